SELECT row_number() OVER (ORDER BY received_at, post_id)::INT AS position,
    post_id, received_at, user_id, text
FROM deliveries QUALIFY position <= 20000
