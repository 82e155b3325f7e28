WITH links AS (
    SELECT posted_at::DATE AS day, user_id,
        unnest(regexp_extract_all(text, 'https?://[^ )]+')) AS url
    FROM dated_deliveries
),
hosts AS (
    SELECT *, lower(regexp_extract(coalesce(visited[-1], url), '://([^/?#:]*)', 1)) AS host
    FROM links LEFT JOIN redirect_walks USING (url)
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, host)::INT AS rank,
    host, count(*) AS count, count(DISTINCT user_id) AS authors
FROM hosts WHERE host <> '' GROUP BY day, host
QUALIFY rank <= 10
