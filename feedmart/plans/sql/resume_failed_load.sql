-- uses: flatten_users, post_states, flatten_post_tags, added_comments
WITH stages AS (
    SELECT stage, (SELECT max(feed_date) FROM feed_records) - days_short AS through
    FROM (VALUES ('after_stop', 1), ('after_retry', 0), ('after_replay', 0)) AS s(stage, days_short)
)
SELECT stage, seen.*
FROM stages, LATERAL (
    SELECT 'stg_posts' AS table_name, count(*) AS row_count,
           ifnull(sum(shares), 0)::BIGINT AS total_shares
    FROM (
        SELECT arg_max(shares, feed_date) AS shares FROM post_states
        WHERE isinf(feed_date) OR feed_date <= through GROUP BY post_id
    )
    UNION ALL
    SELECT 'stg_users', count(*), NULL FROM (
        SELECT user_id FROM stg_users
        UNION SELECT user_id FROM flatten_users WHERE feed_date <= through
    )
    UNION ALL
    SELECT 'stg_post_tags', count(*), NULL FROM (
        SELECT post_id, tag FROM stg_post_tags
        UNION SELECT post_id, tag FROM flatten_post_tags WHERE feed_date <= through
    )
    UNION ALL
    SELECT 'stg_comments', count(*), NULL FROM (
        SELECT post_id FROM stg_comments
        UNION ALL SELECT post_id FROM added_comments WHERE feed_date <= through
    )
) AS seen
