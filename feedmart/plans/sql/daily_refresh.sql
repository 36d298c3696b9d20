-- uses: document_records as feed_records
-- uses: upsert_users as stg_users, upsert_posts as stg_posts, merge_post_tags as stg_post_tags
-- uses: mart_headlines
SELECT * FROM mart_headlines
