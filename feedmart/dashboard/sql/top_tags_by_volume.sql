-- uses: tag_leaderboard
SELECT rank_no::INTEGER AS rank_no, tag, total_posts FROM tag_leaderboard WHERE rank_no <= 10
