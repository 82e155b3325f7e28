WITH mentions AS (
    SELECT DISTINCT post_id, user_id AS author_id, text,
        lower(unnest(regexp_extract_all(text, '\B@(\w+)', 1))) AS name
    FROM latest_deliveries
),
newest AS (
    SELECT user_id AS mentioned_id, post_id, author_id, text
    FROM mentions JOIN accounts ON lower(screen_name) = name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) <= 20
)
SELECT mentioned_id,
    row_number() OVER (PARTITION BY mentioned_id ORDER BY post_id)::INT AS position,
    post_id, author_id, text
FROM newest
