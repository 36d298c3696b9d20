-- uses: tagged_posts
SELECT period_start, tag, count(*) AS total_posts, sum(score)::BIGINT AS total_engagement_score
FROM (
    SELECT tag, score,
           time_bucket(INTERVAL 6 HOUR, post_timestamp) - to_hours(unnest([0, 6, 12, 18]))
               AS period_start
    FROM tagged_posts
    WHERE post_timestamp IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 3
