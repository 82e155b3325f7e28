SELECT sensor_name, scheme, bin, lower_edge, count(*) AS count FROM binned_readings GROUP BY ALL
