-- uses: content_performance
SELECT (row_number() OVER (ORDER BY engagement_score DESC, post_id))::INTEGER AS rank_no, *
FROM content_performance
QUALIFY rank_no <= 10
