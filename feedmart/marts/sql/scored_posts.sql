-- Every post with its score and with its location as reports show it.
SELECT * REPLACE (ifnull(location, 'Unknown') AS location),
       2 * total_reactions + 3 * shares::BIGINT + comments_count AS score
FROM stg_posts
