-- uses: feed
SELECT game_id, is_correct, count(*) AS moves FROM checked_moves GROUP BY 1, 2
