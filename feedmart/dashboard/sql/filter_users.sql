-- uses: user_engagement
SELECT user_id, username, name, age, gender, total_posts, total_engagement_score
FROM user_engagement
WHERE (gender IN ('female', 'other') OR gender IS NULL) AND age BETWEEN 25 AND 44
