WITH timed AS (
    SELECT *, (SELECT max(received_at) FROM deliveries) AS report_time
    FROM terms JOIN report_settings USING (report) WHERE origin = 'posts'
)
SELECT report, report_time,
    row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, term)::INT AS rank,
    term, count(*) AS count
FROM timed WHERE time >= report_time - lookback AND time < report_time
GROUP BY report, report_time, size, term
QUALIFY rank <= size
