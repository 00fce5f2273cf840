SELECT day, game_id, played_at,
  CAST(wc // 60 AS VARCHAR) || ':' || CAST(wc % 60 AS VARCHAR) AS white_clock,
  CAST(bc // 60 AS VARCHAR) || ':' || CAST(bc % 60 AS VARCHAR) AS black_clock
FROM move_log
