SELECT hour(post_timestamp)::INTEGER AS posting_hour,
       rpad(dayname(post_timestamp), 9, ' ') AS day_of_week,
       count(*) AS total_posts,
       (200 * sum(score) + sign(sum(score)) * count(*)) // (2 * count(*)) / 100 AS avg_engagement
FROM (SELECT post_timestamp, total_reactions + 2 * shares::BIGINT AS score FROM stg_posts)
GROUP BY ALL
