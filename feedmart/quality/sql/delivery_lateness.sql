-- uses: post_states
SELECT feed_date, (feed_date - post_timestamp::DATE)::INTEGER AS days_late, count(*) AS new_posts
FROM (SELECT * FROM post_states QUALIFY feed_date = min(feed_date) OVER (PARTITION BY post_id))
WHERE isfinite(feed_date)
GROUP BY ALL
