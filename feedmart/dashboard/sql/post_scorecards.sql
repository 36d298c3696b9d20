-- uses: content_performance, reaction_labels
WITH mixes AS (
    SELECT *, [love_reactions, like_reactions, haha_reactions, wow_reactions, sad_reactions,
               angry_reactions] AS mix
    FROM content_performance
)
SELECT post_id, shares, total_reactions, comments_count, post_length_category, engagement_score,
       total_reactions + 2 * shares::BIGINT AS slot_score,
       rpad(dayname(post_timestamp), 9, ' ') AS day_of_week,
       reaction AS dominant_reaction_type,
       sentiment AS dominant_sentiment
FROM mixes
JOIN reaction_labels ON place = if(total_reactions = 0, 0, list_position(mix, list_max(mix)))
