WITH gaps AS (
    SELECT connection_id, received_at, received_at - lag(received_at) OVER (
        PARTITION BY connection_id ORDER BY received_at) AS gap
    FROM feed WHERE regexp_matches(line, '[^\t-\r\x1c-\x1f\x85\pZ]')
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (
        PARTITION BY connection_id ORDER BY received_at) AS session_no
    FROM gaps
)
SELECT connection_id, min(received_at) AS session_start, max(received_at) AS last_seen,
    count(*) AS lines, last_seen + INTERVAL 60 SECOND AS timeout_at,
    lead(session_start) OVER (PARTITION BY connection_id ORDER BY session_no) AS resumed_at
FROM numbered GROUP BY connection_id, session_no
