WITH uses AS (SELECT post_id, unnest(list_distinct(tags)) AS tag FROM latest_deliveries),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts FROM uses)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts,
    a.tag_posts AS posts_a, b.tag_posts AS posts_b,
    count(*) * (SELECT count(DISTINCT post_id) FROM uses) / (a.tag_posts * b.tag_posts) AS lift
FROM counted AS a JOIN counted AS b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_posts, b.tag_posts
