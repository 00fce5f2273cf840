SELECT game_id, played_at, fen, lm, wc, bc, next_best1, next_best2, evaluation FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY played_at DESC, day DESC) AS rn FROM move_log
) WHERE rn = 1
