-- uses: time_of_day_activity
SELECT (row_number() OVER best_first)::INTEGER AS rank_no, *
FROM time_of_day_activity
WINDOW best_first AS (ORDER BY avg_engagement DESC, posting_hour NULLS LAST, day_of_week)
