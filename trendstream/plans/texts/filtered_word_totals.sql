WITH grown AS (
    SELECT unnest([word, word || ',']) AS word FROM list_words
    WHERE list_name = 'spanish' OR (list_name = 'english' AND NOT contains(word, 'o'))
)
SELECT term, count(*) AS count, count(DISTINCT post_id) AS posts
FROM (SELECT post_id, unnest(tokens) AS term FROM deliveries)
WHERE term <> 'rt' AND term NOT IN (SELECT word FROM grown WHERE length(word) <= 5)
GROUP BY term
