-- uses: raw_posts, raw_tags, raw_comments
SELECT feed_date, 'stg_users' AS table_name, user_id AS record_user_id, username AS dropped_text
FROM feed_records WHERE user_id IS NULL
UNION ALL
SELECT feed_date, 'stg_posts', user_id, post.post_text FROM raw_posts WHERE post.post_id IS NULL
UNION ALL
SELECT feed_date, 'stg_post_tags', user_id, tag FROM raw_tags WHERE post_id IS NULL
UNION ALL
SELECT feed_date, 'stg_comments', user_id, entry.comment FROM raw_comments WHERE post_id IS NULL
