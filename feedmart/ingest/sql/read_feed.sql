-- uses: document_records
SELECT * EXCLUDE (posts, feed_date),
       ifnull(len(posts), 0) AS post_entries,
       ifnull(list_sum([len(p.tags) FOR p IN posts]), 0)::BIGINT AS tag_entries,
       ifnull(list_sum([len(p.comments) FOR p IN posts]), 0)::BIGINT AS comment_entries
FROM document_records
