WITH incoming AS (
    SELECT accounts.screen_name AS archive, post_id AS item_id
    FROM latest_deliveries JOIN accounts USING (user_id)
    WHERE text IS NOT NULL AND posted_at IS NOT NULL
)
SELECT archive, count(*) AS total_posts, count(*) FILTER (rest IS NULL) AS new_posts,
    count(DISTINCT archive) AS archives
FROM (
    FROM incoming FULL JOIN (FROM archive_lines WHERE folder = 'timelines') USING (archive, item_id)
)
GROUP BY ROLLUP (archive)
