WITH counts AS (
    SELECT time::DATE + INTERVAL 1 DAY AS report_time, term,
        count(*) FILTER (hour(time) = 23) AS count, count(*) AS day_count
    FROM terms WHERE origin = 'posts' AND report = 'keywords' GROUP BY ALL
)
SELECT report_time, term,
    CASE WHEN count > 0
        THEN row_number() OVER (PARTITION BY report_time ORDER BY count DESC, term)
    END::INT AS rank,
    count, day_count
FROM counts
