-- uses: tagged_posts, reaction_labels
WITH totals AS (
    SELECT tag,
           count(*) AS total_posts,
           sum(love_reactions)::BIGINT AS total_love,
           sum(like_reactions)::BIGINT AS total_like,
           sum(haha_reactions)::BIGINT AS total_haha,
           sum(wow_reactions)::BIGINT AS total_wow,
           sum(sad_reactions)::BIGINT AS total_sad,
           sum(angry_reactions)::BIGINT AS total_angry,
           [total_love, total_like, total_haha, total_wow, total_sad, total_angry] AS mix,
           if(sum(total_reactions) = 0, 0, list_position(mix, list_max(mix))) AS place
    FROM tagged_posts
    GROUP BY tag
)
SELECT totals.* EXCLUDE (mix, place), sentiment AS dominant_sentiment
FROM totals JOIN reaction_labels USING (place)
