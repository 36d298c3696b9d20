-- The declared paths, with the JSON types that each accepts besides null. Text fields accept any.
SELECT unnest(paths) AS field_path, accepts
FROM (VALUES
    (['posts', 'posts[].tags', 'posts[].comments'], ['ARRAY']),
    (['posts[]', 'posts[].reactions', 'posts[].comments[]'], ['OBJECT']),
    (['user_id', 'posts[].post_id', 'posts[].comments[].user_id'], ['BIGINT', 'UBIGINT']),
    (['posts[].reactions.' || kind FOR kind IN ['like', 'love', 'haha', 'wow', 'sad', 'angry']],
     ['BIGINT', 'UBIGINT']),
    (['username', 'email', 'age', 'gender', 'name', 'date_created', 'posts[].post_text',
      'posts[].timestamp', 'posts[].location', 'posts[].shares', 'posts[].tags[]',
      'posts[].comments[].comment', 'posts[].comments[].timestamp'], NULL)
) AS declared(paths, accepts)
