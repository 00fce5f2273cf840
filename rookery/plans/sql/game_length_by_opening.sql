-- uses: archive
SELECT game_type, ECO, CAST(count(*) AS BIGINT) AS games, avg(moves) AS avg_moves, max(moves) AS max_moves
FROM (
  SELECT Event AS game_type, ECO,
    list_max(list_transform(regexp_extract_all(AN, '(?:^|\s)(\d+)\.\s', 1), lambda n: TRY_CAST(n AS INTEGER))) AS moves
  FROM typed
) WHERE moves IS NOT NULL
GROUP BY game_type, ECO
