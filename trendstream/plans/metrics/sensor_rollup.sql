WITH RECURSIVE links AS (
    FROM (SELECT sensor_name AS child, unnest(parents) AS parent FROM sensors)
    WHERE parent IS NOT NULL
),
reachable(sensor_name, reached) AS (
    FROM links
    UNION
    SELECT sensor_name, parent FROM reachable JOIN links ON child = reached
),
receivers(sensor_name, receiver) AS (
    SELECT DISTINCT sensor_name, sensor_name FROM readings
    UNION
    SELECT sensor_name, parent FROM receivers JOIN links ON child = receiver
    WHERE child NOT IN (SELECT reached FROM reachable WHERE reached = sensor_name)
)
SELECT receiver AS sensor_name, window_end, count(*) AS count, sum(reading) AS total,
    avg(reading) AS mean, min(reading) AS lowest, max(reading) AS highest,
    count(*) FILTER (receiver = receivers.sensor_name) AS own_count
FROM windowed_readings JOIN receivers USING (sensor_name) GROUP BY receiver, window_end
