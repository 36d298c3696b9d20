-- uses: tag_analysis
SELECT (row_number() OVER (ORDER BY avg_engagement_per_post DESC, tag))::INTEGER AS rank_no,
       tag, total_posts, avg_engagement_per_post
FROM tag_analysis
QUALIFY rank_no <= 10
