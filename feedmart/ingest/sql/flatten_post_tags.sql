-- uses: raw_tags
SELECT DISTINCT feed_date, post_id, tag FROM raw_tags WHERE post_id IS NOT NULL AND tag IS NOT NULL
