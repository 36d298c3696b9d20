-- uses: active_days
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d
FROM (SELECT DISTINCT day AS activity_date FROM active_days)
JOIN active_days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
