-- uses: scored_posts
SELECT location,
       count(DISTINCT user_id) AS active_users,
       count(*) AS total_posts,
       sum(shares)::BIGINT AS total_shares,
       sum(total_reactions)::BIGINT AS total_reactions,
       sum(comments_count)::BIGINT AS total_comments,
       (200 * sum(score) + sign(sum(score)) * count(*)) // (2 * count(*)) / 100
           AS avg_engagement_per_post
FROM scored_posts
GROUP BY location
