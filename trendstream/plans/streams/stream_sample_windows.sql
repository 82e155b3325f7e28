WITH RECURSIVE walk AS (
    SELECT client_id, sensor_name, position, recorded_at, reading,
        1::BIGINT AS sample_no, recorded_at AS opened_at, 1 AS held
    FROM numbered_readings WHERE position = 1
    UNION ALL
    SELECT client_id, sensor_name, position, recorded_at, reading,
        sample_no + opens::INT, if(opens, recorded_at, opened_at), if(opens, 1, held + 1)
    FROM (
        SELECT r.*, sample_no, opened_at, held,
            held = 10 OR r.recorded_at >= opened_at + INTERVAL 30 SECOND AS opens
        FROM walk AS w JOIN numbered_readings AS r ON r.client_id = w.client_id
            AND r.sensor_name = w.sensor_name AND r.position = w.position + 1
    )
)
SELECT client_id, sensor_name, sample_no, opened_at, count(*) AS count, sum(reading) AS total,
    sample_no >= max(sample_no) OVER series - 1
        AND opened_at + INTERVAL 60 SECOND > max(max(recorded_at)) OVER series AS live
FROM walk GROUP BY client_id, sensor_name, sample_no, opened_at
WINDOW series AS (PARTITION BY client_id, sensor_name)
