-- uses: raw_posts, flatten_post_tags, merge_post_tags
SELECT post_id, tag, last_feed_date
FROM merge_post_tags
JOIN (SELECT post.post_id, max(feed_date) AS last_feed_date FROM raw_posts GROUP BY ALL)
    USING (post_id)
EXCEPT
SELECT post_id, tag, feed_date FROM flatten_post_tags
