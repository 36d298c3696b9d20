-- uses: content_performance
SELECT post_length_category, count(*) AS total_posts, avg(engagement_score) AS avg_engagement_score
FROM content_performance
GROUP BY ALL
