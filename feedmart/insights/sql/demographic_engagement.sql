-- uses: user_engagement
WITH totals AS (
    SELECT ['gender_age', 'gender', 'age', 'all'][1 + grouping(gender, age_band)] AS grouped_by,
           gender, age_band,
           count(*) AS total_users,
           count(*) FILTER (total_posts > 0) AS posting_users,
           sum(total_posts)::BIGINT AS total_posts,
           sum(total_engagement_score) AS score
    FROM (SELECT *, (10 * floor(age / 10))::INTEGER AS age_band FROM user_engagement)
    GROUP BY CUBE (gender, age_band)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (score),
       score::BIGINT AS total_engagement_score,
       (200 * score + sign(score) * total_posts) // (2 * greatest(total_posts, 1)) / 100
           AS avg_engagement_per_post
FROM totals
