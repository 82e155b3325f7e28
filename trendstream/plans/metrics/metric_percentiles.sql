WITH hours AS (
    SELECT sensor_name, date_trunc('hour', recorded_at) AS hour_start, scheme, count(*) AS count,
        list(if(overflows, 'inf'::DOUBLE, coalesce(lower_edge, '-inf'::DOUBLE)) ORDER BY bin)
            AS edges
    FROM binned_readings GROUP BY ALL
)
SELECT sensor_name, hour_start, scheme, percentile, count,
    edges[percentile * count // 100 + 1] AS estimate
FROM (SELECT *, unnest([50, 90, 99]) AS percentile FROM hours)
