WITH pauses AS (
    SELECT post_id, comment_timestamp AS moment,
           moment - lag(moment) OVER (PARTITION BY post_id ORDER BY moment) AS pause
    FROM stg_comments
    WHERE comment_timestamp IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY post_id ORDER BY moment) AS run
    FROM pauses
)
SELECT post_id, min(moment) AS burst_start, max(moment) AS burst_end, count(*) AS total_comments
FROM runs
GROUP BY post_id, run
HAVING count(*) >= 3
