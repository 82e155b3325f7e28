SELECT report, time_bucket(INTERVAL 30 SECOND, time) + INTERVAL 30 SECOND AS batch_time,
    term, count(*) AS count
FROM terms WHERE origin = 'topic' GROUP BY ALL
