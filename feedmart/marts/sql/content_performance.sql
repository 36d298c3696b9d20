-- uses: scored_posts
SELECT post_id, user_id, post_timestamp, location, shares, love_reactions, wow_reactions,
       angry_reactions, haha_reactions, sad_reactions, like_reactions, total_reactions,
       comments_count,
       length(post_text)::INTEGER AS post_length_chars,
       CASE WHEN post_length_chars < 50 THEN 'Short (< 50 chars)'
            WHEN post_length_chars <= 150 THEN 'Medium (50-150 chars)'
            ELSE 'Long (> 150 chars)' END AS post_length_category,
       score AS engagement_score
FROM stg_posts
JOIN (SELECT post_id, score FROM scored_posts) USING (post_id)
