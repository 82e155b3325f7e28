SELECT url, visited[-1] AS final_url, (len(visited) - 1)::INT AS hops,
    CASE
        WHEN visited[-1] NOT IN (SELECT url FROM redirects WHERE target_url IS NOT NULL)
            THEN 'resolved'
        WHEN list_unique(visited) < len(visited) THEN 'loop'
        ELSE 'too_long'
    END AS status
FROM redirect_walks
