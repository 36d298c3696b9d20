-- uses: flatten_users
WITH openings AS (
    SELECT *, struct_pack(username, email, age, gender, name, date_created) AS profile
    FROM (SELECT * FROM stg_users UNION ALL BY NAME SELECT * FROM flatten_users)
    QUALIFY profile IS DISTINCT FROM
        lag(profile) OVER (PARTITION BY user_id ORDER BY feed_date NULLS FIRST)
)
SELECT * EXCLUDE (feed_date, profile),
       (row_number() OVER in_order)::INTEGER AS version_no,
       feed_date AS valid_from,
       lead(feed_date) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY user_id ORDER BY feed_date NULLS FIRST)
