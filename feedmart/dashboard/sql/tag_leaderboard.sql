-- uses: tag_analysis
SELECT row_number() OVER (ORDER BY total_posts DESC, tag) AS rank_no, * FROM tag_analysis
