-- uses: document_objects, document_values, declared_fields
WITH ill_typed AS (
    SELECT DISTINCT file_id FROM document_values JOIN declared_fields USING (field_path)
    WHERE type <> 'NULL' AND NOT list_contains(accepts, type)
)
SELECT file_id,
       CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN objects IS NULL THEN 'wrong_shape'
            WHEN ill_typed.file_id IS NOT NULL THEN 'wrong_type'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN len(objects) END AS user_records,
       nullif(min(file_id) OVER (PARTITION BY body), file_id) AS copy_of
FROM feed_files
LEFT JOIN document_objects USING (file_id)
LEFT JOIN ill_typed USING (file_id)
