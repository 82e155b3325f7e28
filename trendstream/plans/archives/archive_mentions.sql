WITH mentions AS (
    SELECT post_id, unnest(regexp_extract_all(text, '\B@(\w+)', 1)) AS name, concat(
        post_id, strftime(posted_at, ' %Y-%m-%dT%H:%M:%S+00:00 <'),
        coalesce(nullif(post.screen_name, ''), author.screen_name), '> ',
        replace(replace(text, chr(10), '\n'), chr(13), '\r')) AS line
    FROM latest_deliveries AS post LEFT JOIN accounts AS author USING (user_id)
    WHERE posted_at IS NOT NULL
)
SELECT DISTINCT user_id, post_id, line
FROM mentions JOIN accounts ON lower(screen_name) = lower(name)
