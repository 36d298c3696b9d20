-- Every post as stored and as delivered, with the author and time it keeps.
-- uses: flatten_posts
SELECT *,
       first_value(user_id) OVER in_order AS kept_author,
       first_value(post_timestamp) OVER in_order AS kept_time
FROM (
    SELECT *, DATE '-infinity' AS feed_date FROM stg_posts
    UNION ALL BY NAME SELECT * FROM flatten_posts
)
WINDOW in_order AS (PARTITION BY post_id ORDER BY feed_date)
