-- uses: location_analysis
SELECT row_number() OVER (ORDER BY total_posts DESC, location) AS rank_no, * FROM location_analysis
