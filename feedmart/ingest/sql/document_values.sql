-- The path and JSON type of every value inside a user object.
-- uses: document_objects
SELECT file_id, regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path, node.type
FROM (SELECT file_id, unnest(objects) AS object FROM document_objects), json_tree(object) AS node
WHERE node.fullkey <> '$'
