WITH found AS (
    SELECT post_id, received_at, unnest(['display', 'archive']) AS rule, unnest([
        regexp_extract_all(text, 'https?://[^\t-\r\x1c-\x1f\x85\pZ]+'),
        regexp_extract_all(text, 'https?://[^ )]+')]) AS urls
    FROM distinct_deliveries
)
SELECT post_id, received_at, rule, generate_subscripts(urls, 1)::INT AS position,
    unnest(urls) AS url
FROM found
