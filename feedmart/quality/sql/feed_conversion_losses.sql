-- uses: raw_posts, raw_comments, readable_numbers, readable_times
WITH texts(feed_date, field_path, text) AS (
    SELECT feed_date, 'age', age FROM feed_records
    UNION ALL SELECT feed_date, 'date_created', date_created FROM feed_records
    UNION ALL SELECT feed_date, 'posts[].shares', post.shares FROM raw_posts
    UNION ALL SELECT feed_date, 'posts[].timestamp', post."timestamp" FROM raw_posts
    UNION ALL SELECT feed_date, 'posts[].comments[].timestamp', entry."timestamp" FROM raw_comments
), fields AS (
    SELECT DISTINCT feed_date, unnest([
        'age', 'date_created', 'posts[].shares', 'posts[].timestamp', 'posts[].comments[].timestamp'
    ]) AS field_path
    FROM feed_records
)
SELECT feed_date, field_path,
       count(texts.feed_date) AS entries,
       count(texts.feed_date) - count(text) AS missing,
       count(text) - if(field_path IN ('age', 'posts[].shares'), count(number), count(utc))
           AS unreadable
FROM fields
LEFT JOIN texts USING (feed_date, field_path)
LEFT JOIN readable_numbers USING (text)
LEFT JOIN readable_times USING (text)
GROUP BY feed_date, field_path
