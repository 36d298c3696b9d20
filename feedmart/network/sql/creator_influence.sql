-- uses: comment_links
WITH RECURSIVE people AS (
    SELECT user_id, count(*) OVER () AS n
    FROM (SELECT commenter AS user_id FROM comment_links UNION SELECT author FROM comment_links)
), portions AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY commenter) AS portion FROM comment_links
), ranks(step, user_id, n, influence) AS (
    SELECT 0, user_id, n, 1 / n FROM people
    UNION ALL
    SELECT step + 1, user_id, n, 0.15 / n + 0.85 * ifnull(received, 0) + 0.85 / n * (
        SELECT ifnull(sum(influence), 0) FROM ranks ANTI JOIN portions ON commenter = user_id
    )
    FROM ranks
    LEFT JOIN (
        SELECT author, sum(influence * portion) AS received
        FROM ranks JOIN portions ON commenter = user_id
        GROUP BY author
    ) ON author = user_id
    WHERE step < 20
)
SELECT user_id,
       (SELECT ifnull(sum(weight), 0) FROM comment_links WHERE author = user_id)::BIGINT
           AS comments_received,
       influence
FROM ranks
WHERE step = 20
