WITH named AS (
    SELECT *, screen_name IS DISTINCT FROM lag(screen_name) OVER arrival AS is_change
    FROM distinct_deliveries WHERE screen_name <> ''
    WINDOW arrival AS (PARTITION BY user_id ORDER BY received_at, post_id)
),
numbered AS (
    SELECT *, count_if(is_change) OVER arrival::BIGINT AS period_no FROM named
    WINDOW arrival AS (PARTITION BY user_id ORDER BY received_at, post_id)
)
SELECT user_id, period_no, screen_name, lag(screen_name) OVER periods AS previous_name,
    min(received_at) AS valid_from, lead(min(received_at)) OVER periods AS valid_to,
    count(*) AS deliveries
FROM numbered GROUP BY user_id, period_no, screen_name
WINDOW periods AS (PARTITION BY user_id ORDER BY period_no)
