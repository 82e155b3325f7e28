WITH wanted AS (
    SELECT *, regexp_extract_all(lower(search), '[^\t-\r\x1c-\x1f\x85\pZ]+') AS words FROM searches
),
newest AS (
    FROM wanted JOIN latest_deliveries ON len(words) > 0 AND list_has_all(tokens, words)
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY post_id DESC) <= 20
)
SELECT search_id, search, row_number() OVER (PARTITION BY search_id ORDER BY post_id)::INT AS position,
    post_id, user_id AS author_id, text
FROM newest
