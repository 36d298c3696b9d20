-- uses: mart_headlines
SELECT mart,
       count(total_posts) AS row_count,
       ifnull(sum(total_posts), 0)::BIGINT AS total_posts,
       max(engagement) AS max_engagement,
       row_count = 0 AS is_empty
FROM (VALUES ('user_engagement'), ('content_performance'), ('tag_analysis'),
             ('location_analysis'), ('time_of_day_activity')) AS marts(mart)
LEFT JOIN mart_headlines USING (mart)
GROUP BY mart
