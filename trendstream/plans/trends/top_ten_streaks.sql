WITH listings AS (
    SELECT *, lag(report_time) OVER (PARTITION BY term ORDER BY report_time)
        IS DISTINCT FROM report_time - INTERVAL 10 MINUTE AS starts_streak
    FROM snapshots WHERE origin = 'posts' AND report = 'hashtags'
),
numbered AS (
    SELECT *, count_if(starts_streak) OVER (PARTITION BY term ORDER BY report_time) AS streak
    FROM listings
)
SELECT term, min(report_time) AS first_report, max(report_time) AS last_report,
    count(*) AS reports, min(rank) AS best_rank, max(count) AS peak_count,
    first(report_time ORDER BY count DESC, report_time) AS peak_time
FROM numbered GROUP BY term, streak
