WITH stepped AS (
    SELECT *, abs(reading - lag(reading) OVER (
        PARTITION BY client_id, sensor_name, window_end ORDER BY recorded_at, reading_id)) AS step
    FROM windowed_readings
)
SELECT client_id, sensor_name, window_end, sqrt(avg(reading * reading)) AS rms,
    max(step) AS largest_step, last(reading ORDER BY recorded_at, reading_id) AS last_reading
FROM stepped GROUP BY ALL
