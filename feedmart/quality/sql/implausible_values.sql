WITH outcomes(rule, holds) AS (
    SELECT 'age_is_credible', list(age BETWEEN 13 AND 120) FROM stg_users
    UNION ALL
    SELECT 'shares_not_negative', list(shares >= 0) FROM stg_posts
    UNION ALL
    SELECT 'reactions_add_up', list(total_reactions = love_reactions + like_reactions
        + haha_reactions + wow_reactions + sad_reactions + angry_reactions)
    FROM stg_posts
    UNION ALL
    SELECT 'post_follows_signup', list(post_timestamp >= date_created)
    FROM stg_posts JOIN stg_users USING (user_id)
    UNION ALL
    SELECT 'comment_follows_signup', list(comment_timestamp >= date_created)
    FROM stg_comments JOIN stg_users ON user_id = comment_user_id
    UNION ALL
    SELECT 'comment_follows_post', list(comment_timestamp >= post_timestamp)
    FROM stg_comments JOIN stg_posts USING (post_id)
)
SELECT rule,
       ifnull(list_count(holds), 0) AS rows_checked,
       ifnull(len([1 FOR held IN holds IF NOT held]), 0) AS failures
FROM outcomes
