-- uses: scored_posts, comment_links
WITH RECURSIVE leaders AS (
    SELECT user_id FROM scored_posts WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY sum(score) DESC, user_id LIMIT 10
), reached(user_id, hops, nearest_creator_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM leaders
    UNION ALL
    SELECT commenter, min(hops) + 1, min(nearest_creator_id)
    FROM reached JOIN comment_links ON author = user_id
    WHERE commenter NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY commenter
)
SELECT * FROM reached
