-- uses: active_days
WITH members AS (
    SELECT user_id, date_trunc('month', date_created)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM stg_users
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members
JOIN active_days USING (user_id)
WHERE day >= cohort_month
GROUP BY cohort_month, months_since, cohort_users
