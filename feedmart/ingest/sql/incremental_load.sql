-- uses: flatten_users, flatten_posts, flatten_post_tags, flatten_comments, added_comments
WITH stored(table_name, n) AS (
    SELECT 'stg_users', count(*) FROM stg_users
    UNION ALL SELECT 'stg_posts', count(*) FROM stg_posts
    UNION ALL SELECT 'stg_post_tags', count(*) FROM stg_post_tags
    UNION ALL SELECT 'stg_comments', count(*) FROM stg_comments
), delivered(target, day) AS (
    SELECT 'stg_users', feed_date FROM flatten_users
    UNION ALL SELECT 'stg_posts', feed_date FROM flatten_posts
    UNION ALL SELECT 'stg_post_tags', feed_date FROM flatten_post_tags
    UNION ALL SELECT 'stg_comments', feed_date FROM flatten_comments
), added(target, day) AS (
    SELECT 'stg_users', min(feed_date)
    FROM flatten_users ANTI JOIN stg_users USING (user_id) GROUP BY user_id
    UNION ALL SELECT 'stg_posts', min(feed_date)
    FROM flatten_posts ANTI JOIN stg_posts USING (post_id) GROUP BY post_id
    UNION ALL SELECT 'stg_post_tags', min(feed_date)
    FROM flatten_post_tags ANTI JOIN stg_post_tags USING (post_id, tag) GROUP BY post_id, tag
    UNION ALL SELECT 'stg_comments', feed_date FROM added_comments
), loads AS (
    SELECT unnest((SELECT list(DISTINCT feed_date) FROM feed_records)) AS feed_date, * FROM stored
)
SELECT feed_date, table_name,
       (SELECT count(*) FROM delivered WHERE target = table_name AND day = feed_date) AS batch_rows,
       (SELECT count(*) FROM added WHERE target = table_name AND day = feed_date) AS inserted_rows,
       n + (SELECT count(*) FROM added WHERE target = table_name AND day <= feed_date) AS rows_after
FROM loads
