-- uses: raw_posts, raw_tags, raw_comments
WITH ids(stage, table_name, feed_date, id) AS (
    SELECT 'feed', 'stg_users', feed_date, user_id FROM feed_records
    UNION ALL SELECT 'feed', 'stg_posts', feed_date, post.post_id FROM raw_posts
    UNION ALL SELECT 'feed', 'stg_post_tags', feed_date, post_id FROM raw_tags
    UNION ALL SELECT 'feed', 'stg_comments', feed_date, post_id FROM raw_comments
    UNION ALL SELECT 'stored', 'stg_users', NULL, user_id FROM stg_users
    UNION ALL SELECT 'stored', 'stg_posts', NULL, post_id FROM stg_posts
    UNION ALL SELECT 'stored', 'stg_post_tags', NULL, post_id FROM stg_post_tags
    UNION ALL SELECT 'stored', 'stg_comments', NULL, post_id FROM stg_comments
), checks AS (
    SELECT unnest(['stored', 'feed']) AS stage, *
    FROM (VALUES
        ('stg_users', 'user_id', 'unique'), ('stg_users', 'user_id', 'not_null'),
        ('stg_posts', 'post_id', 'unique'), ('stg_posts', 'post_id', 'not_null'),
        ('stg_post_tags', 'post_id', 'not_null'), ('stg_comments', 'post_id', 'not_null')
    ) AS declared(table_name, column_name, check_name)
)
SELECT stage, table_name, column_name, check_name,
       ifnull(sum(copies), 0)::BIGINT AS rows_checked,
       if(check_name = 'unique',
          count(id) FILTER (copies > 1),
          ifnull(sum(copies) FILTER (id IS NULL), 0))::BIGINT AS failures,
       failures = 0 AS passed
FROM checks
LEFT JOIN (SELECT *, count(*) AS copies FROM ids GROUP BY ALL) USING (stage, table_name)
GROUP BY stage, table_name, column_name, check_name
