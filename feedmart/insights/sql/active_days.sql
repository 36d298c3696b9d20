-- The days on which each user posted or commented.
SELECT * FROM (
    SELECT user_id, post_timestamp::DATE AS day FROM stg_posts
    UNION SELECT comment_user_id, comment_timestamp::DATE FROM stg_comments
)
WHERE user_id IS NOT NULL AND day IS NOT NULL
