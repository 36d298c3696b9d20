-- uses: merged_post_overview
SELECT * FROM merged_post_overview
