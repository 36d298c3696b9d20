SELECT DISTINCT gender, min(age) OVER () AS min_age, max(age) OVER () AS max_age FROM stg_users
