WITH entries AS (
    SELECT followee_id AS user_id, 'followers' AS direction, follower_id AS other_id
    FROM follow_edges
    UNION
    SELECT follower_id, 'following', followee_id FROM follow_edges
)
SELECT entries.*, own.screen_name, other_id || chr(9) || other.screen_name AS line
FROM entries
JOIN accounts AS own ON own.user_id = entries.user_id
JOIN accounts AS other ON other.user_id = other_id
