SELECT *, stored_rows - comments_count AS surplus
FROM (
    SELECT post_id, comments_count,
           (SELECT count(*) FROM stg_comments c WHERE c.post_id = p.post_id) AS stored_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_comments) c
            WHERE c.post_id = p.post_id) AS distinct_rows
    FROM stg_posts p
)
WHERE comments_count <> stored_rows OR comments_count <> distinct_rows
