SELECT topic, partition_id, offset_no,
    34 + coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0)
        AS record_bytes,
    CASE
        WHEN record_key IS NULL AND record_value IS NULL THEN 'no_key_or_value'
        WHEN record_bytes > 1048576 THEN 'too_large'
    END AS reject_reason
FROM records
