WITH positions AS (
    SELECT partition_id, max(offset_no) + 1 AS position
    FROM consumer_marks WHERE group_name = 'trends' AND topic = 'posts' GROUP BY ALL
),
placed AS (
    SELECT *, position BETWEEN min(offset_no) OVER own AND max(offset_no) OVER own + 1 AS is_usable
    FROM post_records LEFT JOIN positions USING (partition_id)
    WINDOW own AS (PARTITION BY partition_id)
)
SELECT reset_policy, partition_id, offset_no, record_time, record_value
FROM (SELECT *, unnest(['latest', 'earliest']) AS reset_policy FROM placed)
WHERE CASE WHEN is_usable THEN offset_no >= position ELSE reset_policy = 'earliest' END
