-- uses: raw_posts
SELECT *, count(*) AS copies
FROM (
    SELECT feed_date, 'user_id' AS column_name, user_id AS repeated_id FROM feed_records
    UNION ALL SELECT feed_date, 'post_id', post.post_id FROM raw_posts
)
WHERE repeated_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
