-- The delivered time texts that convert, with their values in UTC.
-- uses: raw_posts, raw_comments
WITH texts AS (
    SELECT date_created AS text FROM feed_records
    UNION SELECT post."timestamp" FROM raw_posts
    UNION SELECT entry."timestamp" FROM raw_comments
), parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?)?$',
        ['date', 'clock', 'sign', 'hh', 'mm']
    ) AS part
    FROM texts
)
SELECT text,
       try_cast(part.date || part.clock AS TIMESTAMP)
           - to_hours(coalesce(try_cast(part.sign || part.hh AS INTEGER), 0))
           - to_minutes(coalesce(try_cast(part.sign || part.mm AS INTEGER), 0)) AS utc
FROM parts
WHERE utc IS NOT NULL
