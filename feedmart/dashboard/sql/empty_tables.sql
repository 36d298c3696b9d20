-- uses: materialize_marts
SELECT mart AS table_name, is_empty FROM materialize_marts WHERE mart <> 'time_of_day_activity'
UNION ALL
SELECT 'stg_posts', count(*) = 0 FROM stg_posts
