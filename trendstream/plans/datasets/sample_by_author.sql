SELECT post_id, received_at, user_id, text, ('0x' || md5(user_id::VARCHAR)[:8])::BIGINT AS draw
FROM deliveries WHERE draw <= 429496729
