SELECT post_id, message ->> '$.created_at' AS created_at, text,
    (message ->> '$.user.id')::BIGINT AS user_id, screen_name,
    message ->> '$.user.location' AS user_location,
    [tag ->> '$.text' FOR tag IN (message -> '$.entities.hashtags')::JSON[]] AS hashtags
FROM messages WHERE origin = 'feed' AND message IS NOT NULL
