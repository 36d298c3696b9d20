-- The comments that the deliveries add, each with the date of the one that adds it.
-- uses: flatten_comments
SELECT * FROM flatten_comments
ANTI JOIN stg_comments USING (post_id, comment_user_id, comment_timestamp)
WHERE comment_user_id IS NOT NULL AND comment_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_id, comment_user_id, comment_timestamp ORDER BY feed_date, comment_text DESC
) = 1
UNION ALL
SELECT min(feed_date), post_id, comment_user_id, comment_text, comment_timestamp
FROM flatten_comments d
WHERE (comment_user_id IS NULL OR comment_timestamp IS NULL)
  AND NOT EXISTS (
      SELECT 1 FROM stg_comments s
      WHERE s.post_id = d.post_id
        AND s.comment_user_id IS NOT DISTINCT FROM d.comment_user_id
        AND s.comment_text IS NOT DISTINCT FROM d.comment_text
        AND s.comment_timestamp IS NOT DISTINCT FROM d.comment_timestamp
  )
GROUP BY ALL
