WITH ends AS (
    SELECT topic, partition_id, min(offset_no) AS head, max(offset_no) + 1 AS tail
    FROM records GROUP BY ALL
),
starts AS (
    SELECT *, unnest(['head', 'tail']) AS whence, unnest([head + 100, tail - 100]) AS start_offset
    FROM ends
)
SELECT whence, topic, partition_id, offset_no, record_time, start_offset,
    octet_length(record_value) AS value_bytes
FROM records JOIN starts USING (topic, partition_id) WHERE offset_no >= start_offset
