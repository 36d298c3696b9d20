-- uses: user_copies
SELECT * FROM user_copies
QUALIFY row_number() OVER (
    PARTITION BY feed_date, user_id
    ORDER BY date_created DESC, username DESC, email DESC, age DESC, gender DESC, name DESC
) = 1
