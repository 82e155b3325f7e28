WITH windowed AS (
    SELECT *, date_trunc('hour', posted_at) + unnest(range(1, 13)) * INTERVAL 1 HOUR AS report_time
    FROM latest_deliveries WHERE retweeted_id IS NOT NULL AND posted_at IS NOT NULL
),
totals AS (
    SELECT report_time, retweeted_id, count(DISTINCT user_id) AS retweeters,
        count(*) AS retweets, min(retweeted_user_id) AS author_id
    FROM windowed GROUP BY ALL
)
SELECT report_time,
    row_number() OVER (PARTITION BY report_time ORDER BY retweeters DESC, retweeted_id)::INT
        AS rank,
    retweeted_id, retweeters, retweets, screen_name AS author_name
FROM totals LEFT JOIN accounts ON user_id = author_id
QUALIFY rank <= 10
