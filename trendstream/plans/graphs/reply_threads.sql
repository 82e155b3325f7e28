WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT post_id, user_id, in_reply_to_status_id AS answered,
        CASE WHEN answered < post_id AND answered IN (SELECT post_id FROM posts)
            THEN answered END AS parent
    FROM latest_deliveries
),
walk AS (
    SELECT post_id, user_id, post_id AS root_id, 0 AS depth, answered IS NOT NULL AS broken
    FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.post_id, nodes.user_id, root_id, depth + 1, broken
    FROM walk JOIN nodes ON parent = walk.post_id
)
SELECT post_id, root_id, depth, count(*) OVER thread AS thread_posts,
    count(DISTINCT user_id) OVER thread AS thread_authors, broken
FROM walk WINDOW thread AS (PARTITION BY root_id)
