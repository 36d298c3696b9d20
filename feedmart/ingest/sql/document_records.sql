-- The records of the accepted documents as one delivery, whose date does not matter.
-- uses: document_objects, validate_feed_files
SELECT file_id, unnest(from_json(object, '{
    "user_id": "BIGINT", "username": "VARCHAR", "email": "VARCHAR", "age": "VARCHAR",
    "gender": "VARCHAR", "name": "VARCHAR", "date_created": "VARCHAR",
    "posts": [{
        "post_id": "BIGINT", "post_text": "VARCHAR", "timestamp": "VARCHAR",
        "location": "VARCHAR", "shares": "VARCHAR",
        "reactions": {"like": "BIGINT", "love": "BIGINT", "haha": "BIGINT",
                      "wow": "BIGINT", "sad": "BIGINT", "angry": "BIGINT"},
        "tags": ["VARCHAR"],
        "comments": [{"user_id": "BIGINT", "comment": "VARCHAR", "timestamp": "VARCHAR"}]
    }]
}')), DATE '1970-01-01' AS feed_date
FROM (SELECT file_id, unnest(objects) AS object FROM document_objects)
WHERE file_id IN (SELECT file_id FROM validate_feed_files WHERE verdict = 'ok')
