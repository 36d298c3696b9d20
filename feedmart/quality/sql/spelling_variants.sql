WITH spellings(column_name, spelling, total_posts) AS (
    SELECT 'tag', tag, count(*) FROM stg_post_tags GROUP BY tag
    UNION ALL SELECT 'location', location, count(*) FROM stg_posts GROUP BY location
)
SELECT *, first_value(spelling) OVER (
    PARTITION BY column_name, lower(nfc_normalize(regexp_replace(spelling, '^ *#| ', '', 'g')))
    ORDER BY total_posts DESC, spelling
) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
