UNPIVOT (
    SELECT ifnull(sum(COLUMNS('^(love|wow|angry|haha|sad|like)_|shares|comments_count')), 0)::BIGINT
    FROM stg_posts
) ON COLUMNS(*) INTO NAME interaction_type VALUE total_count
