WITH erased_users AS (
    SELECT user_id FROM stg_users WHERE age < 18
), erased_posts AS (
    SELECT post_id FROM stg_posts SEMI JOIN erased_users USING (user_id)
)
SELECT 'stg_users' AS table_name, * FROM stg_users ANTI JOIN erased_users USING (user_id)
UNION ALL BY NAME
SELECT 'stg_posts' AS table_name, * FROM stg_posts ANTI JOIN erased_users USING (user_id)
UNION ALL BY NAME
SELECT 'stg_post_tags' AS table_name, * FROM stg_post_tags ANTI JOIN erased_posts USING (post_id)
UNION ALL BY NAME
SELECT 'stg_comments' AS table_name, *
FROM stg_comments
ANTI JOIN erased_posts USING (post_id)
ANTI JOIN erased_users ON comment_user_id = erased_users.user_id
