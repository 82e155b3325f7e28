SELECT sensor_name,
    coalesce(array_to_string(
        [concat(tag.key, '=', tag.value) FOR tag IN list_sort(map_entries(tags))], ','), '')
        AS tag_set,
    window_end, count(*) AS count, sum(reading) AS total, avg(reading) AS mean,
    min(reading) AS lowest, max(reading) AS highest
FROM windowed_readings GROUP BY ALL
