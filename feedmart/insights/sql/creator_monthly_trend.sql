-- uses: scored_posts
WITH monthly AS (
    SELECT user_id, date_trunc('month', post_timestamp)::DATE AS month_start,
           count(*) AS total_posts, sum(score)::BIGINT AS score
    FROM scored_posts
    WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT this.user_id, this.month_start, this.total_posts,
       this.score AS total_engagement_score,
       this.score - ifnull(before.score, 0) AS score_change,
       (sum(this.score) OVER (PARTITION BY this.user_id ORDER BY this.month_start))::BIGINT
           AS running_score,
       rank() OVER (PARTITION BY this.month_start ORDER BY this.score DESC) AS rank_in_month
FROM monthly this
LEFT JOIN monthly before
    ON before.user_id = this.user_id AND before.month_start = this.month_start - INTERVAL 1 MONTH
