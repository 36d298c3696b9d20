-- uses: flatten_users
SELECT * EXCLUDE (feed_date)
FROM (
    SELECT *, DATE '-infinity' AS feed_date FROM stg_users
    UNION ALL BY NAME SELECT * FROM flatten_users
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY feed_date DESC) = 1
