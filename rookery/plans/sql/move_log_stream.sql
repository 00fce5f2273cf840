-- uses: feed
, rows AS (
  SELECT CAST(m.ts AS DATE) AS day, m.game_id, m.ts AS played_at, m.seq, m.fen, m.lm, m.wc, m.bc,
    b.next_best1, b.next_best2,
    CASE WHEN m.prev_fen IS NOT NULL THEN CAST(100 * ((length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'P', ''))) - (length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'p', '')))) + 300 * ((length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'N', ''))) - (length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'n', '')))) + 300 * ((length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'B', ''))) - (length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'b', '')))) + 500 * ((length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'R', ''))) - (length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'r', '')))) + 900 * ((length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'Q', ''))) - (length(split_part(m.prev_fen, ' ', 1)) - length(replace(split_part(m.prev_fen, ' ', 1), 'q', '')))) AS INTEGER) END AS evaluation
  FROM moves m LEFT JOIN best b ON m.prev_fen = b.fen
)
SELECT day, game_id, played_at, fen, lm, wc, bc, next_best1, next_best2, evaluation FROM (
  SELECT *, row_number() OVER (PARTITION BY day, played_at, game_id ORDER BY seq DESC) AS rn FROM rows
) WHERE rn = 1
