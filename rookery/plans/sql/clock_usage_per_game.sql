-- uses: feed
SELECT game_id, CAST(count(*) AS BIGINT) AS moves,
  CAST(arg_min(wc, seq) - arg_max(wc, seq) AS INTEGER) AS white_used,
  CAST(arg_min(bc, seq) - arg_max(bc, seq) AS INTEGER) AS black_used
FROM moves GROUP BY game_id
