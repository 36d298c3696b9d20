-- uses: scored_posts, tagged_posts
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, tag))::INTEGER AS rank_no,
       tag, count(*) AS total_posts, count(*) / all_posts AS post_share
FROM tagged_posts
JOIN (SELECT location, count(*) AS all_posts FROM scored_posts GROUP BY ALL) USING (location)
GROUP BY location, tag, all_posts
QUALIFY rank_no <= 10
