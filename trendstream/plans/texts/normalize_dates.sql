WITH zoned AS (
    SELECT *, timezone('America/New_York', timezone('UTC', posted_at)) AS local_time,
        (posted_at - local_time)::VARCHAR AS behind
    FROM distinct_deliveries
)
SELECT post_id, received_at, posted_at,
    strftime(local_time, '%Y-%m-%dT%H:%M:%S-') || regexp_replace(behind, ':00$', '') AS iso_text,
    strftime(local_time, '%Y-%m-%d') AS date_text,
    strftime(local_time, '%H:%M:%S') AS time_text,
    date_text || ' ' || time_text AS date_time_text,
    date_time_text || if(behind = '04:00:00', ' EDT', ' EST') AS zoned_text
FROM zoned
