-- uses: flatten_posts
WITH latest AS (
    SELECT first_value(user_id) OVER (PARTITION BY post_id ORDER BY feed_date) AS author,
           shares::BIGINT AS shares, total_reactions AS reactions, comments_count
    FROM flatten_posts
    QUALIFY feed_date = max(feed_date) OVER (PARTITION BY post_id)
)
SELECT author AS user_id,
       count(*) AS total_posts,
       sum(shares)::BIGINT AS total_shares,
       sum(reactions)::BIGINT AS total_reactions,
       sum(comments_count)::BIGINT AS total_comments,
       sum(2 * reactions + 3 * shares + comments_count)::BIGINT AS total_engagement_score
FROM latest
WHERE author IS NOT NULL
GROUP BY author
