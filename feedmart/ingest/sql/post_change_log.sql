-- uses: post_states
WITH states AS (
    SELECT *, struct_pack(
        post_text, location, shares, love_reactions, wow_reactions, angry_reactions,
        sad_reactions, like_reactions, haha_reactions, total_reactions, comments_count
    ) AS state
    FROM post_states
), steps AS (
    SELECT *, lag(state) OVER (PARTITION BY post_id ORDER BY feed_date) AS was
    FROM states
)
SELECT feed_date, post_id,
       CASE WHEN was IS NULL THEN 'insert'
            WHEN was IS DISTINCT FROM state THEN 'update'
            ELSE 'unchanged' END AS change_type,
       total_reactions - ifnull(was.total_reactions, 0) AS reactions_gain,
       shares::BIGINT - ifnull(was.shares, 0) AS shares_gain,
       comments_count::BIGINT - ifnull(was.comments_count, 0) AS comments_gain,
       user_id IS DISTINCT FROM kept_author AS author_ignored,
       post_timestamp IS DISTINCT FROM kept_time AS time_ignored
FROM steps
WHERE isfinite(feed_date)
