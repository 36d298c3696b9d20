-- uses: user_engagement
SELECT dominant_sentiment, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS user_share
FROM user_engagement
WHERE age IS NOT NULL
GROUP BY dominant_sentiment
