-- The delivered number texts that convert, with their values.
-- uses: raw_posts
SELECT text, try_cast(trunc(try_cast(text AS DECIMAL(38, 18))) AS INTEGER) AS number
FROM (SELECT age AS text FROM feed_records UNION SELECT post.shares FROM raw_posts)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *') AND number IS NOT NULL
