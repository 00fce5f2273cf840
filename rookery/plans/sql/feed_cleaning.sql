-- Distinct feed lines, routed and decoded, and valid moves tied to their games.
WITH lines AS (
  SELECT DISTINCT ON (feed_id, seq) feed_id, seq, ts, payload FROM feed_lines
), parsed AS (
  SELECT feed_id, seq, ts,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM lines
), shaped AS (
  SELECT *, j IS NULL AS malformed,
    j IS NOT NULL AND json_type(j) = 'OBJECT' AND coalesce(list_bool_and(list_transform(json_keys(j), lambda k:
      CASE WHEN k IN ('fen', 'lm') THEN json_type(j, '$.' || k) = 'VARCHAR'
           WHEN k IN ('wc', 'bc') THEN json_type(j, '$.' || k) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           ELSE false END)), true) AS is_move
  FROM parsed
), decoded AS (
  SELECT feed_id, seq, ts, malformed, is_move,
    CASE WHEN json_type(j, '$.fen') = 'VARCHAR' THEN j ->> '$.fen' END AS fen,
    CASE WHEN json_type(j, '$.lm') = 'VARCHAR' THEN j ->> '$.lm' END AS lm,
    CASE WHEN json_type(j, '$.wc') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(trunc(CAST(j ->> '$.wc' AS DOUBLE)) AS INTEGER) END AS wc,
    CASE WHEN json_type(j, '$.bc') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(trunc(CAST(j ->> '$.bc' AS DOUBLE)) AS INTEGER) END AS bc,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j ->> '$.id' END AS game_id,
    CASE WHEN json_type(j, '$.speed') = 'VARCHAR' THEN j ->> '$.speed' END AS speed,
    CASE WHEN json_type(j, '$.status.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j ->> '$.status.id' AS INTEGER) END AS status_id,
    CASE WHEN json_type(j, '$.status.name') = 'VARCHAR' THEN j ->> '$.status.name' END AS status_name,
    CASE WHEN json_type(j, '$.winner') IS NULL OR json_type(j, '$.winner') = 'NULL' THEN 'none'
         WHEN json_type(j, '$.winner') = 'VARCHAR' THEN j ->> '$.winner'
         ELSE CAST(json_extract(j, '$.winner') AS VARCHAR) END AS winner,
    j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object
  FROM shaped
), msgs AS (
  SELECT *,
    is_move AND fen IS NOT NULL AND wc IS NOT NULL AND bc IS NOT NULL AS move_ok,
    NOT malformed AND NOT is_move AND is_object AND game_id IS NOT NULL AND fen IS NOT NULL
      AND speed IS NOT NULL AND status_id IS NOT NULL AND status_name IS NOT NULL AS event_ok
  FROM decoded
), seqd AS (
  SELECT *,
    last_value(CASE WHEN event_ok THEN game_id END IGNORE NULLS) OVER w AS prior_game,
    last_value(fen IGNORE NULLS) OVER w AS prev_fen
  FROM msgs WHERE move_ok OR event_ok
  WINDOW w AS (PARTITION BY feed_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), moves AS (
  SELECT feed_id, seq, ts, coalesce(prior_game, 'unassigned:' || feed_id) AS game_id, fen, lm, wc, bc, prev_fen,
    prior_game IS NOT NULL AS has_game
  FROM seqd WHERE move_ok
), events AS (
  SELECT feed_id, seq, ts, game_id, fen, speed, status_id, status_name, winner FROM msgs WHERE event_ok
), best AS (
  SELECT fen,
    max(CASE WHEN rk = 1 THEN move END) AS next_best1,
    max(CASE WHEN rk = 2 THEN move END) AS next_best2
  FROM (
    SELECT fen, move, row_number() OVER (PARTITION BY fen ORDER BY score DESC, move) AS rk
    FROM (SELECT fen, move, max(score) AS score FROM move_candidates WHERE score IS NOT NULL GROUP BY fen, move)
  ) WHERE rk <= 2 GROUP BY fen
), summaries AS (
  SELECT l.game_id, l.status_name AS status,
    CAST((SELECT count(*) FROM moves m WHERE m.game_id = l.game_id AND m.seq < l.seq) AS INTEGER) AS moves_num,
    l.speed, l.winner
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY seq DESC) AS rn FROM events) l
  WHERE rn = 1
)
, log_prev AS (
  SELECT *, lag(fen) OVER (PARTITION BY game_id ORDER BY played_at, day) AS prev_fen FROM move_log
), pairs AS (
  SELECT DISTINCT prev_fen, lm FROM moves
  UNION
  SELECT DISTINCT prev_fen, lm FROM log_prev
), parsed_pairs AS (
  SELECT prev_fen, lm,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(
      split_part(prev_fen, ' ', 1), '/', ''), '8', '        '), '7', '       '), '6', '      '), '5', '     '),
      '4', '    '), '3', '   '), '2', '  '), '1', ' ') AS board,
    split_part(prev_fen, ' ', 2) AS side,
    ascii(substr(lm, 1, 1)) - 97 AS ff, TRY_CAST(substr(lm, 2, 1) AS INTEGER) AS fr,
    ascii(substr(lm, 3, 1)) - 97 AS tf, TRY_CAST(substr(lm, 4, 1) AS INTEGER) AS tr,
    substr(lm, 5, 1) AS promo
  FROM pairs WHERE prev_fen IS NOT NULL AND lm IS NOT NULL AND regexp_full_match(lm, '[a-h][1-8][a-h][1-8][qrbn]?')
), squares AS (
  SELECT *,
    substr(board, (8 - fr) * 8 + ff + 1, 1) AS piece,
    substr(board, (8 - tr) * 8 + tf + 1, 1) AS target,
    side = 'w' AS white, tf - ff AS dx, tr - fr AS dy,
    CASE WHEN side = 'w' THEN 1 ELSE -1 END AS fwd
  FROM parsed_pairs WHERE length(board) = 64 AND side IN ('w', 'b')
), judged AS (
  SELECT prev_fen, lm,
    contains(CASE WHEN white THEN 'PNBRQK' ELSE 'pnbrqk' END, piece) AND piece <> ' '
    AND NOT (contains(CASE WHEN white THEN 'PNBRQK' ELSE 'pnbrqk' END, target) AND target <> ' ')
    AND CASE lower(piece)
      WHEN 'p' THEN (CASE WHEN tr = (CASE WHEN white THEN 8 ELSE 1 END) THEN promo <> '' ELSE promo = '' END) AND (
          (dx = 0 AND dy = fwd AND target = ' ')
          OR (dx = 0 AND dy = 2 * fwd AND fr = (CASE WHEN white THEN 2 ELSE 7 END) AND target = ' '
              AND substr(board, (8 - (fr + fwd)) * 8 + ff + 1, 1) = ' ')
          OR (abs(dx) = 1 AND dy = fwd AND target <> ' '
              AND contains(CASE WHEN white THEN 'pnbrqk' ELSE 'PNBRQK' END, target))
          OR (abs(dx) = 1 AND dy = fwd AND fr = (CASE WHEN white THEN 5 ELSE 4 END) AND target = ' '
              AND substr(board, (8 - fr) * 8 + tf + 1, 1) = (CASE WHEN white THEN 'p' ELSE 'P' END)))
      WHEN 'n' THEN promo = '' AND ((abs(dx) = 1 AND abs(dy) = 2) OR (abs(dx) = 2 AND abs(dy) = 1))
      WHEN 'k' THEN promo = '' AND (greatest(abs(dx), abs(dy)) = 1
          OR (ff = 4 AND fr = (CASE WHEN white THEN 1 ELSE 8 END) AND dy = 0 AND abs(dx) = 2 AND CASE
              WHEN dx > 0 THEN substr(board, (8 - fr) * 8 + 8, 1) = (CASE WHEN white THEN 'R' ELSE 'r' END)
                   AND substr(board, (8 - fr) * 8 + 6, 1) = ' ' AND substr(board, (8 - fr) * 8 + 7, 1) = ' '
              ELSE substr(board, (8 - fr) * 8 + 1, 1) = (CASE WHEN white THEN 'R' ELSE 'r' END)
                   AND substr(board, (8 - fr) * 8 + 2, 1) = ' ' AND substr(board, (8 - fr) * 8 + 3, 1) = ' '
                   AND substr(board, (8 - fr) * 8 + 4, 1) = ' ' END))
      WHEN 'b' THEN promo = '' AND abs(dx) = abs(dy) AND dx <> 0
      WHEN 'r' THEN promo = '' AND (dx = 0) <> (dy = 0)
      WHEN 'q' THEN promo = '' AND (abs(dx) = abs(dy) OR (dx = 0) <> (dy = 0)) AND greatest(abs(dx), abs(dy)) > 0
      ELSE false END
    AND (lower(piece) NOT IN ('b', 'r', 'q') OR coalesce(list_bool_and(list_transform(
          range(1, greatest(abs(dx), abs(dy))),
          lambda i: substr(board, (8 - (fr + i * sign(dy))) * 8 + (ff + i * sign(dx)) + 1, 1) = ' ')), true))
    AS ok
  FROM squares
), checked_moves AS (
  SELECT m.*, coalesce(j.ok, false) AS is_correct
  FROM moves m LEFT JOIN judged j ON m.prev_fen = j.prev_fen AND m.lm = j.lm
)
