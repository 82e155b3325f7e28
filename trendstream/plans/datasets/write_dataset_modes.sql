SELECT step, mode, outcome, count(post_id) AS row_count, count(DISTINCT post_id) AS distinct_posts,
    coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes
FROM (
    VALUES (1, 'create', 'written', true, false), (2, 'create', 'refused', true, false),
        (3, 'append', 'written', true, true), (4, 'overwrite', 'written', false, true)
) AS steps(step, mode, outcome, has_originals, has_retweets)
LEFT JOIN posts ON if(retweeted_id IS NULL, has_originals, has_retweets)
GROUP BY ALL
