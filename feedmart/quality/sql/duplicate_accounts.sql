WITH RECURSIVE clues AS (
    SELECT user_id, 'email' AS field, lower(trim(email, ' ')) AS value FROM stg_users
    UNION ALL SELECT user_id, 'username', lower(trim(username, ' ')) FROM stg_users
), linked AS (
    SELECT a.user_id, b.user_id AS other
    FROM clues a JOIN clues b USING (field, value)
    WHERE value <> '' AND a.user_id <> b.user_id
), connected(user_id, member) AS (
    SELECT user_id, user_id FROM linked
    UNION SELECT other, member FROM connected JOIN linked USING (user_id)
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM connected GROUP BY user_id
