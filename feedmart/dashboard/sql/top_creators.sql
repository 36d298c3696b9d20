-- uses: user_engagement
SELECT (row_number() OVER (ORDER BY total_engagement_score DESC, user_id))::INTEGER AS rank_no,
       user_id, username, total_posts, total_engagement_score
FROM user_engagement
WHERE age IS NOT NULL
QUALIFY rank_no <= 10
