-- uses: scored_posts
SELECT post_id, user_id, score AS engagement_score,
       (count(*) OVER recent)::INTEGER AS baseline_posts,
       avg(score) OVER recent AS baseline_score
FROM scored_posts
WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
WINDOW recent AS (
    PARTITION BY user_id ORDER BY post_timestamp, post_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_posts >= 5 AND baseline_score > 0
    AND score * baseline_posts >= 5 * sum(score) OVER recent
