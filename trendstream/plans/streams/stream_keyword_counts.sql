SELECT date_trunc('hour', posted_at) AS hour_start, term,
    count(*) AS count, count(DISTINCT post_id) AS posts
FROM (SELECT posted_at, post_id, unnest(tokens) AS term FROM messages WHERE origin = 'topic')
WHERE posted_at IS NOT NULL AND term IN (FROM watch_words) GROUP BY ALL
