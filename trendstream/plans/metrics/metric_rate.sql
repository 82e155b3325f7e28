WITH RECURSIVE walk AS (
    SELECT client_id, sensor_name, position, recorded_at, reading, recorded_at AS opened_at
    FROM numbered_readings WHERE position = 1
    UNION ALL
    SELECT r.client_id, r.sensor_name, r.position, r.recorded_at, r.reading,
        if(r.recorded_at >= opened_at + INTERVAL 30 SECOND, r.recorded_at, opened_at)
    FROM walk AS w JOIN numbered_readings AS r ON r.client_id = w.client_id
        AND r.sensor_name = w.sensor_name AND r.position = w.position + 1
),
marked AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, opened_at)
        + unnest([INTERVAL 30 SECOND, INTERVAL 60 SECOND]) AS measured_at
    FROM walk
),
live AS (
    SELECT client_id, sensor_name, measured_at, sum(reading) AS total, count(*) AS count,
        date_diff('microsecond', min(opened_at), measured_at) / 1e6 AS age
    FROM marked WHERE recorded_at < measured_at AND measured_at < opened_at + INTERVAL 60 SECOND
    GROUP BY client_id, sensor_name, measured_at
)
SELECT client_id, sensor_name, measured_at, if(age < 30, age + 30, age) AS elapsed_seconds,
    total / elapsed_seconds AS sum_per_second, count / elapsed_seconds AS count_per_second
FROM live
