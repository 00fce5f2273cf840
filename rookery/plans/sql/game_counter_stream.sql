-- uses: feed
SELECT game_id, CAST(sum(CASE WHEN n = 1 AND NOT ok THEN 1 ELSE 0 END) AS BIGINT) AS mistakes,
  CAST(sum(CASE WHEN n = 1 AND ok THEN 1 ELSE 0 END) AS BIGINT) AS correct
FROM (SELECT game_id, 1 AS n, is_correct AS ok FROM checked_moves
      UNION ALL SELECT game_id, 0, false FROM events)
GROUP BY game_id
