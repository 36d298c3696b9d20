-- uses: post_states
SELECT * EXCLUDE (feed_date, kept_author, kept_time)
         REPLACE (kept_author AS user_id, kept_time AS post_timestamp)
FROM post_states
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY feed_date DESC) = 1
