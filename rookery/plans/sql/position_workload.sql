-- uses: feed
SELECT m.fen, m.moves, m.games, c.fen IS NOT NULL AS has_candidates
FROM (SELECT prev_fen AS fen, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT game_id) AS BIGINT) AS games
      FROM moves WHERE prev_fen IS NOT NULL GROUP BY prev_fen) m
LEFT JOIN (SELECT DISTINCT fen FROM move_candidates WHERE score IS NOT NULL) c ON m.fen = c.fen
