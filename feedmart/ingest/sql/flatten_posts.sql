-- uses: post_copies
SELECT * FROM post_copies
QUALIFY row_number() OVER (
    PARTITION BY feed_date, post_id
    ORDER BY post_timestamp DESC, user_id DESC, post_text DESC, location DESC, shares DESC,
             love_reactions DESC, wow_reactions DESC, angry_reactions DESC, sad_reactions DESC,
             like_reactions DESC, haha_reactions DESC, comments_count DESC
) = 1
