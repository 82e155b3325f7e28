WITH incoming AS (
    SELECT screen_name AS archive, post_id AS item_id, rest
    FROM archived_posts JOIN accounts ON user_id = author_id
),
saved AS (
    FROM split_archive_lines
    WHERE folder = 'timelines' AND regexp_matches(line, '^-?\d+ ') AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY archive, item_id ORDER BY line_id DESC) = 1
)
SELECT archive, item_id AS post_id, item_id || ' ' || coalesce(incoming.rest, saved.rest) AS line
FROM incoming FULL JOIN saved USING (archive, item_id)
