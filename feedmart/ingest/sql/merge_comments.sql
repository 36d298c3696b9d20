-- uses: added_comments
SELECT * FROM stg_comments UNION ALL SELECT * EXCLUDE (feed_date) FROM added_comments
