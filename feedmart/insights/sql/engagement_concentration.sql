-- uses: scored_posts
WITH authors AS (
    SELECT sum(score) AS total,
           ceil(100 * row_number() OVER (ORDER BY total DESC, user_id) / count(*) OVER ())::INTEGER
               AS top_percent
    FROM scored_posts
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT top_percent, count(*) AS creators, sum(total)::BIGINT AS total_engagement_score,
       sum(sum(total)) OVER (ORDER BY top_percent) / nullif(sum(sum(total)) OVER (), 0)
           AS cumulative_share
FROM authors
GROUP BY top_percent
