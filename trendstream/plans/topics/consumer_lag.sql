WITH ends AS (
    SELECT topic, partition_id, min(offset_no) AS head, max(offset_no) + 1 AS high_water
    FROM records GROUP BY ALL
),
lags AS (
    SELECT group_name, topic, ends.partition_id, high_water,
        max(offset_no + 1) FILTER (marks.partition_id = ends.partition_id) AS position,
        high_water - coalesce(position, head) AS lag
    FROM ends JOIN consumer_marks AS marks USING (topic)
    GROUP BY group_name, topic, ends.partition_id, head, high_water
)
SELECT *, sum(lag) OVER own::BIGINT AS topic_lag, max(lag) OVER own AS topic_max_lag
FROM lags WINDOW own AS (PARTITION BY group_name, topic)
