WITH counts AS (FROM window_counts WHERE origin = 'posts' AND report = 'hashtags'),
gains AS (
    SELECT recent.report_time, recent.term, recent.count,
        coalesce(earlier.count, 0) AS previous_count, recent.count - previous_count AS gain
    FROM counts AS recent LEFT JOIN counts AS earlier
        ON earlier.term = recent.term AND earlier.report_time = recent.report_time - INTERVAL 1 HOUR
)
SELECT report_time,
    row_number() OVER (PARTITION BY report_time ORDER BY gain DESC, term)::INT AS rank,
    term, count, previous_count, gain
FROM gains WHERE gain > 0
QUALIFY rank <= 10
