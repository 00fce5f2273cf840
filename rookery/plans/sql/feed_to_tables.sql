-- uses: feed
, stored AS (
  SELECT game_id, count(*) AS stored_moves FROM (SELECT DISTINCT CAST(ts AS DATE), ts, game_id FROM moves) GROUP BY 1
), counted AS (
  SELECT game_id, count(*) FILTER (n = 1 AND ok) AS correct, count(*) FILTER (n = 1 AND NOT ok) AS mistakes
  FROM (SELECT game_id, 1 AS n, is_correct AS ok FROM checked_moves UNION ALL SELECT game_id, 0, false FROM events)
  GROUP BY 1
)
SELECT game_id, coalesce(stored_moves, 0) AS stored_moves, status, speed, winner, moves_num, correct, mistakes
FROM counted LEFT JOIN stored USING (game_id) LEFT JOIN summaries USING (game_id)
