-- uses: upsert_posts as stg_posts, merge_post_tags as stg_post_tags, tag_analysis
SELECT * FROM tag_analysis
