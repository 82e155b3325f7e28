WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) + 19) // 20 AS page_no
    FROM latest_deliveries
)
SELECT post_id, user_id, page_no, row_number() OVER (page ORDER BY post_id)::INT AS position,
    min(post_id) OVER page - 1 AS next_max_id, text
FROM paged WINDOW page AS (PARTITION BY user_id, page_no)
