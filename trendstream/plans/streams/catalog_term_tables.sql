SELECT seen_after, report, term, count(*) AS count,
    max(time_bucket(INTERVAL 30 SECOND, time)) + INTERVAL 30 SECOND AS last_batch_time
FROM (SELECT DISTINCT record_time::DATE AS seen_after FROM post_records)
JOIN terms ON origin = 'topic' AND time::DATE <= seen_after
GROUP BY ALL
