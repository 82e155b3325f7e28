WITH inward AS (
    SELECT followee_id AS user_id, list(DISTINCT follower_id) AS ids FROM follow_edges GROUP BY ALL
),
outward AS (
    SELECT follower_id AS user_id, list(DISTINCT followee_id) AS ids FROM follow_edges GROUP BY ALL
)
SELECT user_id, screen_name, coalesce(len(inward.ids), 0) AS followers,
    coalesce(len(outward.ids), 0) AS followees,
    coalesce(len(list_intersect(inward.ids, outward.ids)), 0) AS mutuals
FROM accounts FULL JOIN inward USING (user_id) FULL JOIN outward USING (user_id)
