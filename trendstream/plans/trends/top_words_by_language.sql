WITH words AS (
    SELECT posted_at::DATE AS day, coalesce(lang, 'und') AS lang, unnest(tokens) AS term
    FROM dated_deliveries
)
SELECT day, lang,
    row_number() OVER (PARTITION BY day, lang ORDER BY count(*) DESC, term)::INT AS rank,
    term, count(*) AS count
FROM words ANTI JOIN list_words ON list_words.lang = words.lang AND word = term
WHERE term <> 'rt' GROUP BY day, lang, term
QUALIFY rank <= 10
