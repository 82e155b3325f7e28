WITH newest AS (
    SELECT follower_id AS reader_id, post_id, user_id AS author_id, text
    FROM (SELECT DISTINCT * FROM follow_edges) JOIN latest_deliveries ON user_id = followee_id
    QUALIFY row_number() OVER (PARTITION BY follower_id ORDER BY post_id DESC) <= 20
)
SELECT reader_id, row_number() OVER (PARTITION BY reader_id ORDER BY post_id)::INT AS position,
    post_id, author_id, text
FROM newest
