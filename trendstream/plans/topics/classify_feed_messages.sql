SELECT line_id, connection_id,
    CASE
        WHEN regexp_full_match(line, '[\t-\r\x1c-\x1f\x85\pZ]*') THEN 'keepalive'
        WHEN message IS NULL THEN 'corrupt'
        WHEN text <> '' THEN 'post'
        WHEN (message ->> '$.delete') IS NOT NULL THEN 'delete'
        WHEN (message ->> '$.limit') IS NOT NULL THEN 'limit'
        WHEN (message ->> '$.timeout') = 'true' THEN 'timeout'
        WHEN (message ->> '$.hangup') = 'true' THEN 'hangup'
        ELSE 'other'
    END AS kind,
    CASE kind
        WHEN 'post' THEN post_id
        WHEN 'delete' THEN (message ->> '$.delete.status.id')::BIGINT
    END AS post_id
FROM messages WHERE origin = 'feed'
