SELECT reading_id, sensor_name, recorded_at, row_number() OVER so_far AS position,
    sum(reading) OVER so_far AS running_total
FROM finite_readings WINDOW so_far AS (PARTITION BY sensor_name ORDER BY recorded_at, reading_id)
