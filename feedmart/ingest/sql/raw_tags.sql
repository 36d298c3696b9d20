-- Every entry of the delivered tag lists.
-- uses: raw_posts
SELECT feed_date, user_id, post.post_id, unnest(post.tags) AS tag FROM raw_posts
