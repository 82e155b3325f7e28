SELECT partition_id, offset_no, time_bucket(INTERVAL 30 SECOND, record_time) AS batch_start,
    batch_start + INTERVAL 30 SECOND AS batch_time, message IS NULL AS malformed, post_id,
    posted_at, (message ->> '$.user.id')::BIGINT AS user_id, screen_name, text,
    [tag ->> '$.text' FOR tag IN (message -> '$.entities.hashtags')::JSON[]] AS hashtags,
    (message ->> '$.in_reply_to_status_id')::BIGINT AS in_reply_to_status_id,
    (message ->> '$.retweeted_status.id')::BIGINT AS retweeted_id
FROM messages WHERE origin = 'topic'
