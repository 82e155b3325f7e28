WITH nodes AS (
    SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
        CASE node.type
            WHEN 'OBJECT' THEN 'record'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'long'
            WHEN 'UBIGINT' THEN if(try_cast(node.value AS BIGINT) IS NULL, 'double', 'long')
            ELSE lower(node.type)
        END AS kind
    FROM feed, json_tree(message) AS node WHERE node.fullkey <> '$' AND node.type <> 'NULL'
)
SELECT path,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN any_value(kind)
        WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
        ELSE 'string'
    END AS field_type,
    count(*) AS occurrences
FROM nodes GROUP BY path
