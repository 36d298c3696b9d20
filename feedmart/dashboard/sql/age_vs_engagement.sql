-- uses: user_engagement
SELECT user_id, username, name, age, gender, total_posts, avg_engagement_per_post
FROM user_engagement
WHERE age IS NOT NULL AND total_posts > 0
