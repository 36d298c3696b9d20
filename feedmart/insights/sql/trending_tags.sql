-- uses: tagged_posts
WITH weekly AS (
    SELECT date_trunc('week', post_timestamp)::DATE AS week_start, tag, count(*) AS n
    FROM tagged_posts
    WHERE post_timestamp IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.week_start, this.tag, this.n AS total_posts, ifnull(before.n, 0) AS previous_posts,
           total_posts - previous_posts AS growth
    FROM weekly this
    LEFT JOIN weekly before ON before.tag = this.tag AND before.week_start = this.week_start - 7
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, tag))::INTEGER AS rank_no,
       tag, total_posts, previous_posts, growth
FROM compared
WHERE growth > 0
QUALIFY rank_no <= 10
