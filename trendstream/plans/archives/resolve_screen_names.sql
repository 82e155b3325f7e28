SELECT post_id, received_at,
    coalesce(nullif(post.screen_name, ''), author.screen_name) AS author_name,
    CASE WHEN retweeted_status IS NOT NULL
        THEN coalesce(nullif(retweeted_status.screen_name, ''), original.screen_name)
    END AS original_name,
    coalesce(concat('RT @', original_name, ': ') || retweeted_status.text, text) AS full_text
FROM deliveries AS post
LEFT JOIN accounts AS author ON author.user_id = post.user_id
LEFT JOIN accounts AS original ON original.user_id = retweeted_user_id
