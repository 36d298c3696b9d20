-- uses: tagged_posts
WITH uses AS (
    SELECT post_id, score, tag, count(*) OVER (PARTITION BY tag) AS n FROM tagged_posts
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_posts,
       count(*) * (SELECT count(DISTINCT post_id) FROM uses) / (a.n * b.n) AS lift,
       (200 * sum(score) + sign(sum(score)) * count(*)) // (2 * count(*)) / 100
           AS avg_engagement_per_post
FROM uses a
JOIN uses b USING (post_id, score)
WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
