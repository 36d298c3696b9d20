-- uses: tagged_posts
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY score DESC, post_id))::INTEGER AS rank_no,
       post_id, user_id, username, score AS engagement_score
FROM tagged_posts
LEFT JOIN stg_users USING (user_id)
QUALIFY rank_no <= 10
