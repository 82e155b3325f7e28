SELECT DISTINCT screen_name || '-favorites' AS archive, post_id, post_id || ' ' || rest AS line
FROM favorites JOIN accounts USING (user_id) JOIN archived_posts USING (post_id)
