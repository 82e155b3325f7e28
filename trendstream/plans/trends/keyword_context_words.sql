WITH keywords AS (
    SELECT posted_at::DATE AS day, word AS keyword, unnest(list_distinct(tokens)) AS term
    FROM dated_deliveries JOIN watch_words ON list_contains(tokens, word)
)
SELECT day, keyword,
    row_number() OVER (PARTITION BY day, keyword ORDER BY count(*) DESC, term)::INT AS rank,
    term, count(*) AS count
FROM keywords WHERE term <> keyword AND term NOT IN (FROM stop_words)
GROUP BY day, keyword, term
QUALIFY rank <= 10
