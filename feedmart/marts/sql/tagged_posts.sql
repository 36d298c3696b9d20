-- Every stored post once for each of its tags.
-- uses: scored_posts
SELECT * FROM stg_post_tags JOIN scored_posts USING (post_id)
