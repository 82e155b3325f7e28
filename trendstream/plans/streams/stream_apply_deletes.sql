WITH topic AS (FROM messages WHERE origin = 'topic')
SELECT post_id, count(*) OVER post AS copies, min(record_time) OVER post AS first_seen,
    record_time AS last_seen, screen_name, text
FROM topic
ANTI JOIN (SELECT (message ->> '$.delete.status.id')::BIGINT AS post_id FROM topic) USING (post_id)
WHERE post_id IS NOT NULL AND text <> ''
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (post ORDER BY record_time DESC, partition_id DESC, offset_no DESC) = 1
