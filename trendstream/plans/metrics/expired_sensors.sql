SELECT client_id, sensor_name, recorded_at AS last_seen,
    recorded_at + to_seconds(expiry_seconds) AS expired_at,
    lead(recorded_at) OVER (PARTITION BY client_id, sensor_name ORDER BY recorded_at) AS resumed_at
FROM readings JOIN sensors USING (sensor_name) WHERE expiry_seconds > 0
QUALIFY coalesce(resumed_at, (SELECT max(recorded_at) FROM readings)) > expired_at
