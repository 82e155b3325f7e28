WITH uses AS (SELECT posted_at, user_id, unnest(tags) AS term FROM dated_deliveries),
windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, posted_at)
        + unnest(range(1, 7)) * INTERVAL 10 MINUTE AS report_time
    FROM uses
)
SELECT report_time,
    row_number() OVER (PARTITION BY report_time ORDER BY count(*) DESC, term)::INT AS rank,
    term, count(*) AS count, count(DISTINCT user_id) AS authors
FROM windowed GROUP BY report_time, term
QUALIFY rank <= 10
