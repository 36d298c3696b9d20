-- uses: raw_comments, readable_times
SELECT feed_date, post_id, entry.user_id AS comment_user_id, entry.comment AS comment_text,
       utc AS comment_timestamp
FROM raw_comments
LEFT JOIN readable_times ON text = entry."timestamp"
WHERE post_id IS NOT NULL
