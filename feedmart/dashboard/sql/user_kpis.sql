-- uses: user_engagement
SELECT *, round_even(total_posts / nullif(total_users, 0) * 10, 0) / 10 AS avg_posts_per_user
FROM (
    SELECT count(*) AS total_users,
           ifnull(sum(total_posts), 0)::BIGINT AS total_posts,
           ifnull(sum(total_engagement_score), 0)::BIGINT AS total_engagement_score
    FROM user_engagement
    WHERE age IS NOT NULL
)
