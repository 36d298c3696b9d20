-- uses: scored_posts
WITH means AS (
    SELECT location, hour(post_timestamp)::INTEGER AS posting_hour, count(*) AS total_posts,
           (200 * sum(score) + sign(sum(score)) * count(*)) // (2 * count(*)) / 100
               AS avg_engagement
    FROM scored_posts
    WHERE post_timestamp IS NOT NULL
    GROUP BY location, ROLLUP (posting_hour)
)
SELECT hourly.*, overall.avg_engagement AS location_avg_engagement
FROM means hourly
JOIN means overall USING (location)
WHERE hourly.posting_hour IS NOT NULL AND overall.posting_hour IS NULL
QUALIFY row_number() OVER (
    PARTITION BY location ORDER BY hourly.avg_engagement DESC, hourly.posting_hour
) = 1
