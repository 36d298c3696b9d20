-- uses: user_kpis, sentiment_distribution, top_creators, age_vs_engagement, engagement_by_length
-- uses: interaction_totals, top_posts, top_tags_by_volume, top_tags_by_engagement
-- uses: location_leaderboard, hourly_engagement
SELECT 'user_kpis' AS panel,
       unnest(['total_users', 'total_posts', 'total_engagement_score', 'avg_posts_per_user'])
           AS label,
       unnest([total_users, total_posts, total_engagement_score, avg_posts_per_user]) AS figure
FROM user_kpis
UNION ALL
SELECT 'sentiment_distribution', dominant_sentiment, user_count FROM sentiment_distribution
UNION ALL
SELECT 'top_creators', user_id::VARCHAR, total_engagement_score FROM top_creators
UNION ALL
SELECT 'age_vs_engagement', user_id::VARCHAR, avg_engagement_per_post FROM age_vs_engagement
UNION ALL
SELECT 'engagement_by_length', post_length_category, avg_engagement_score FROM engagement_by_length
UNION ALL
SELECT 'interaction_totals', interaction_type, total_count FROM interaction_totals
UNION ALL
SELECT 'top_posts', post_id::VARCHAR, engagement_score FROM top_posts
UNION ALL
SELECT 'top_tags_by_volume', tag, total_posts FROM top_tags_by_volume
UNION ALL
SELECT 'top_tags_by_engagement', tag, avg_engagement_per_post FROM top_tags_by_engagement
UNION ALL
SELECT 'location_leaderboard', location, total_posts FROM location_leaderboard
UNION ALL
SELECT 'hourly_engagement', posting_hour::VARCHAR, avg_engagement FROM hourly_engagement
