-- A typed row for every post entry that has an id.
-- uses: raw_posts, readable_numbers, readable_times
SELECT feed_date, post.post_id, user_id, post.post_text, utc AS post_timestamp, post.location,
       ifnull(number, 0) AS shares,
       ifnull(post.reactions.love, 0) AS love_reactions,
       ifnull(post.reactions.wow, 0) AS wow_reactions,
       ifnull(post.reactions.angry, 0) AS angry_reactions,
       ifnull(post.reactions.sad, 0) AS sad_reactions,
       ifnull(post.reactions."like", 0) AS like_reactions,
       ifnull(post.reactions.haha, 0) AS haha_reactions,
       love_reactions + wow_reactions + angry_reactions + sad_reactions + like_reactions
           + haha_reactions AS total_reactions,
       ifnull(len(post.comments), 0)::INTEGER AS comments_count
FROM raw_posts
LEFT JOIN readable_numbers n ON n.text = post.shares
LEFT JOIN readable_times t ON t.text = post."timestamp"
WHERE post.post_id IS NOT NULL
