-- Every entry of the delivered post lists.
SELECT feed_date, user_id, unnest(posts) AS post FROM feed_records
