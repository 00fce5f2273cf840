SELECT game_id, played_at, fen, lm, next_best1, next_best2 FROM (
  SELECT *, lag(fen) OVER (PARTITION BY game_id ORDER BY played_at, day) AS prev_fen,
    row_number() OVER (PARTITION BY game_id ORDER BY played_at, day) AS rn
  FROM move_log
) WHERE rn = 1 OR fen IS DISTINCT FROM prev_fen
