-- uses: scored_posts
SELECT date_trunc('hour', post_timestamp) AS hour_start, location,
       count(*) AS total_posts,
       sum(shares)::BIGINT AS total_shares,
       sum(total_reactions)::BIGINT AS total_reactions,
       sum(score)::BIGINT AS total_engagement_score
FROM scored_posts
WHERE post_timestamp IS NOT NULL
GROUP BY ALL
