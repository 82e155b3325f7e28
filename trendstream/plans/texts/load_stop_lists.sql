WITH requests AS (
    SELECT unnest(['en', 'english', 'es', 'spanish', 'fr', 'russian', 'xx']) AS request
),
by_code AS (SELECT request, list_name FROM requests JOIN word_lists ON lang = request),
picks AS (
    FROM by_code UNION SELECT request, request FROM requests ANTI JOIN by_code USING (request)
)
SELECT DISTINCT request, list_name, word FROM picks JOIN list_words USING (list_name)
