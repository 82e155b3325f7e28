SELECT unnest(['none', 'deflate', 'snappy']) AS codec, post_id, received_at, created_at, user_id,
    screen_name, text, entities, retweeted_status
FROM deliveries
