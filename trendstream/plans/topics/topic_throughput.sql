WITH sized AS (
    SELECT time_bucket(INTERVAL 30 SECOND, record_time) AS window_start,
        unnest([topic, NULL]) AS topic,
        coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0) AS size
    FROM records
)
SELECT window_start, topic, count(*) AS records, count(*) / 30 AS records_per_second,
    sum(size) / 30 AS bytes_per_second, avg(size) AS avg_bytes, max(size) AS max_bytes
FROM sized GROUP BY ALL
