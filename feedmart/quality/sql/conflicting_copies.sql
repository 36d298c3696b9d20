-- uses: user_copies, post_copies
WITH copies(feed_date, table_name, repeated_id, content) AS (
    SELECT feed_date, 'stg_users', user_id, to_json(user_copies) FROM user_copies
    UNION ALL SELECT feed_date, 'stg_posts', post_id, to_json(post_copies) FROM post_copies
)
SELECT feed_date, table_name, repeated_id, field.key AS column_name
FROM copies, json_each(content) AS field
GROUP BY ALL
HAVING count(DISTINCT [field.value]) > 1
