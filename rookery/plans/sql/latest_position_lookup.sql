SELECT json_object('game_id', game_id, 'fen', fen, 'lm', lm, 'wc', wc, 'bc', bc,
                   'next_best1', next_best1, 'next_best2', next_best2, 'evaluation', evaluation)::VARCHAR AS document,
  game_id, played_at
FROM move_log ORDER BY played_at DESC, game_id DESC LIMIT 1
