-- uses: archive
, played AS (
  SELECT Result, list_transform(
    list_filter(
      list_transform(regexp_split_to_array(trim(regexp_replace(AN, '\{[^}]*\}?', ' ', 'g')), '\s+'), lambda w: regexp_replace(w, '^[0-9]+\.+', '')),
      lambda w: w NOT IN ('', '1-0', '0-1', '1/2-1/2', '*')),
    lambda w: regexp_replace(w, '[+#!?]+$', '')) AS moves
  FROM typed
), lines AS (
  SELECT Result, ply, array_to_string(moves[1:ply], ' ') AS line, moves[ply] AS move
  FROM played, unnest(range(1, len(moves) + 1)) AS p(ply)
)
SELECT line, CAST(ply AS INTEGER) AS ply, move, count(*) AS games, CAST(count_if(Result = '1-0') AS BIGINT) AS white_wins,
  CAST(count_if(Result = '0-1') AS BIGINT) AS black_wins, CAST(count_if(Result = '1/2-1/2') AS BIGINT) AS draw_count,
  count_if(Result = '1-0') / count(*) AS white_success_rate, count_if(Result = '0-1') / count(*) AS black_success_rate
FROM lines GROUP BY line, ply, move HAVING count(*) >= 10
