-- A typed row for every record that has a user id.
-- uses: readable_numbers, readable_times
SELECT feed_date, user_id, username, email, number AS age, gender, name, utc AS date_created
FROM feed_records r
LEFT JOIN readable_numbers n ON n.text = r.age
LEFT JOIN readable_times t ON t.text = r.date_created
WHERE user_id IS NOT NULL
