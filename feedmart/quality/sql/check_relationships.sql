WITH orphans(relationship, missing_id) AS (
    SELECT 'post_author', user_id FROM stg_posts ANTI JOIN stg_users USING (user_id)
    UNION ALL SELECT 'tag_post', post_id FROM stg_post_tags ANTI JOIN stg_posts USING (post_id)
    UNION ALL SELECT 'comment_post', post_id FROM stg_comments ANTI JOIN stg_posts USING (post_id)
    UNION ALL SELECT 'comment_author', comment_user_id
    FROM stg_comments ANTI JOIN stg_users ON comment_user_id = user_id
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
