-- uses: flatten_post_tags
SELECT post_id, tag FROM stg_post_tags UNION SELECT post_id, tag FROM flatten_post_tags
