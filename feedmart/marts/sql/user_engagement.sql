-- uses: scored_posts, reaction_labels
WITH totals AS (
    SELECT user_id,
           count(post_id) AS total_posts,
           ifnull(sum(shares), 0)::BIGINT AS total_shares,
           ifnull(sum(COLUMNS('(like|love|haha|wow|sad|angry)_reactions')), 0)::BIGINT
               AS 'total_\1',
           ifnull(sum(total_reactions), 0)::BIGINT AS total_reactions,
           ifnull(sum(comments_count), 0)::BIGINT AS total_comments,
           ifnull(sum(score), 0) AS score
    FROM stg_users LEFT JOIN scored_posts USING (user_id)
    GROUP BY user_id
), mixes AS (
    SELECT *, [total_love, total_like, total_haha, total_wow, total_sad, total_angry] AS mix
    FROM totals
)
SELECT user_id, username, name, age, gender, total_posts, total_shares, total_like, total_love,
       total_haha, total_wow, total_sad, total_angry, total_reactions, total_comments,
       score::BIGINT AS total_engagement_score,
       (200 * score + sign(score) * total_posts) // (2 * greatest(total_posts, 1)) / 100
           AS avg_engagement_per_post,
       reaction AS dominant_reaction_type,
       sentiment AS dominant_sentiment
FROM stg_users
JOIN mixes USING (user_id)
JOIN reaction_labels ON place = if(total_reactions = 0, 0, list_position(mix, list_max(mix)))
