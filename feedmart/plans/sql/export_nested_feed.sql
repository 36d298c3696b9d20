WITH tags AS (
    SELECT post_id, count(*) AS tags FROM stg_post_tags GROUP BY post_id
), comments AS (
    SELECT post_id, count(*) AS comments, sum(length(comment_text)) AS comment_chars,
           max(comment_timestamp) AS latest
    FROM stg_comments
    GROUP BY post_id
)
SELECT user_id, username, age, date_created,
       count(post_id) AS total_posts,
       ifnull(sum(shares), 0)::BIGINT AS total_shares,
       ifnull(sum(love_reactions + wow_reactions + angry_reactions + sad_reactions
           + like_reactions + haha_reactions), 0)::BIGINT AS total_reactions,
       ifnull(sum(tags), 0)::BIGINT AS tag_entries,
       ifnull(sum(comments), 0)::BIGINT AS comment_entries,
       (ifnull(sum(length(post_text)), 0) + ifnull(sum(comment_chars), 0))::BIGINT AS text_chars,
       max(latest) AS latest_comment
FROM stg_users
FULL JOIN stg_posts USING (user_id)
LEFT JOIN tags USING (post_id)
LEFT JOIN comments USING (post_id)
GROUP BY ALL
