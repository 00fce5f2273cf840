-- uses: feed
SELECT l.prev_fen AS fen, l.lm AS move, CAST(count(*) AS DOUBLE) AS score
FROM log_prev l JOIN judged j ON l.prev_fen = j.prev_fen AND l.lm = j.lm
WHERE j.ok
GROUP BY l.prev_fen, l.lm
