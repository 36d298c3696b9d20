-- uses: scored_posts
SELECT hour(post_timestamp)::INTEGER AS posting_hour,
       count(*) AS total_posts,
       sum(shares)::BIGINT AS total_shares,
       sum(total_reactions)::BIGINT AS total_reactions,
       (200 * sum(score) + sign(sum(score)) * count(*)) // (2 * count(*)) / 100 AS avg_engagement
FROM scored_posts
GROUP BY ALL
