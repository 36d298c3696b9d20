-- Every merged post with its author's handle and its numbers of tags and comments.
-- uses: upsert_users, upsert_posts, merge_post_tags, merge_comments
SELECT post_id, user_id, username, post_timestamp, shares, total_reactions, comments_count,
       (SELECT count(*) FROM merge_post_tags t WHERE t.post_id = p.post_id) AS stored_tags,
       (SELECT count(*) FROM merge_comments c WHERE c.post_id = p.post_id) AS stored_comments
FROM upsert_posts p
LEFT JOIN upsert_users USING (user_id)
