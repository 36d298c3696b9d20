-- uses: comment_links
SELECT author AS user_id,
       sum(weight)::BIGINT AS comments_received,
       count(*) AS commenters,
       count(*) FILTER (posts >= 2) AS returning_commenters,
       first(commenter ORDER BY weight DESC, commenter) AS top_commenter_id,
       max(weight) AS top_commenter_comments
FROM comment_links
GROUP BY author
