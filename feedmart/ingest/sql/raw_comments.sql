-- Every entry of the delivered comment lists.
-- uses: raw_posts
SELECT feed_date, user_id, post.post_id, unnest(post.comments) AS entry FROM raw_posts
