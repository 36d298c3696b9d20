SELECT post_id, user_id AS author_id, comment_user_id, comment_timestamp,
       (epoch_us(comment_timestamp) - epoch_us(post_timestamp)) / 1e6 AS delay_seconds
FROM stg_comments
JOIN stg_posts USING (post_id)
WHERE comment_timestamp BETWEEN post_timestamp AND post_timestamp + INTERVAL 1 HOUR
