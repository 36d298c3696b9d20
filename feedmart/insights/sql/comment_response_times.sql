SELECT post_id, count(*) AS timed_comments, min(delay) AS first_delay_seconds,
       median(delay) AS median_delay_seconds, max(delay) AS last_delay_seconds
FROM (
    SELECT post_id, (epoch_us(comment_timestamp) - epoch_us(post_timestamp)) / 1e6 AS delay
    FROM stg_comments JOIN stg_posts USING (post_id)
)
WHERE delay >= 0
GROUP BY post_id
