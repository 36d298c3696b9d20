-- Who commented on whose posts, how often, and under how many posts.
SELECT comment_user_id AS commenter, user_id AS author, count(*) AS weight,
       count(DISTINCT post_id) AS posts
FROM stg_comments
JOIN stg_posts USING (post_id)
WHERE comment_user_id <> user_id
GROUP BY ALL
