SELECT reading_id, client_id, sensor_name, recorded_at, quota_stat, quota_bound, quota_is_upper,
    CASE quota_stat
        WHEN 'avg' THEN avg(reading) OVER recent
        WHEN 'count' THEN count(*) OVER recent
        WHEN 'max' THEN max(reading) OVER recent
        WHEN 'min' THEN min(reading) OVER recent
        WHEN 'sum' THEN sum(reading) OVER recent
    END AS observed
FROM finite_readings JOIN sensors USING (sensor_name)
WHERE isfinite(quota_bound) AND quota_is_upper IS NOT NULL
WINDOW recent AS (
    PARTITION BY client_id, sensor_name ORDER BY epoch_us(recorded_at) RANGE 59999999 PRECEDING)
QUALIFY if(quota_is_upper, observed > quota_bound, observed < quota_bound)
