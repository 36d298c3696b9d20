-- Every row of every mart in one layout.
-- uses: user_engagement, content_performance, tag_analysis, location_analysis
-- uses: time_of_day_activity
SELECT 'time_of_day_activity' AS mart, posting_hour::VARCHAR AS entity, day_of_week, total_posts,
       avg_engagement AS engagement
FROM time_of_day_activity
UNION ALL
SELECT 'user_engagement', user_id::VARCHAR, NULL, total_posts, avg_engagement_per_post
FROM user_engagement
UNION ALL
SELECT 'content_performance', post_id::VARCHAR, NULL, 1, engagement_score FROM content_performance
UNION ALL
SELECT 'tag_analysis', tag, NULL, total_posts, avg_engagement_per_post FROM tag_analysis
UNION ALL
SELECT 'location_analysis', location, NULL, total_posts, avg_engagement_per_post
FROM location_analysis
