WITH frontiers AS (
    SELECT received_at, posted_at, max(posted_at) OVER (
        ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS frontier
    FROM dated_deliveries
),
measured AS (
    SELECT date_trunc('hour', received_at) AS hour_start,
        greatest(date_diff('second', posted_at, frontier), 0) AS lateness,
        unnest([30, 600, 3600, 43200]) AS allowed_seconds
    FROM frontiers
)
SELECT hour_start, allowed_seconds, count(*) AS arrivals,
    count(*) FILTER (lateness > allowed_seconds) AS late_rows, max(lateness) AS max_late_seconds
FROM measured GROUP BY ALL
