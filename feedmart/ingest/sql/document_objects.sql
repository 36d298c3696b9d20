-- The user objects of every document that is an object or an array of objects.
WITH parsed AS (
    SELECT file_id, try_cast(body AS JSON) AS document FROM feed_files
)
SELECT file_id,
       CASE json_type(document)
           WHEN 'OBJECT' THEN [document]
           WHEN 'ARRAY' THEN json_extract(document, '$[*]')
       END AS objects
FROM parsed
WHERE len([o FOR o IN objects IF json_type(o) IS DISTINCT FROM 'OBJECT']) = 0
