SELECT report, received_at::DATE AS load_date, time::DATE AS term_date, count(*) AS occurrences,
    count(DISTINCT term) AS distinct_terms, min(time) AS first_time, max(time) AS last_time
FROM terms WHERE origin = 'posts' GROUP BY ALL
