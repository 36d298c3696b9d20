-- uses: comment_links
WITH RECURSIVE tied AS (
    SELECT commenter AS user_id, author AS friend FROM comment_links
    INTERSECT SELECT author, commenter FROM comment_links
), connected(user_id, lower_id) AS (
    SELECT user_id, user_id FROM tied
    UNION
    SELECT friend, lower_id FROM connected JOIN tied USING (user_id) WHERE lower_id < friend
)
SELECT user_id, ties, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, count(*) AS ties FROM tied GROUP BY user_id)
JOIN (SELECT user_id, min(lower_id) AS group_id FROM connected GROUP BY user_id) USING (user_id)
