SELECT topic, partition_id, offset_no, record_time, record_key, record_value
FROM records WHERE starts_with(topic, 'posts')
QUALIFY (max(record_time) OVER (PARTITION BY topic, partition_id ORDER BY offset_no))::DATE
    = DATE '2024-03-10'
