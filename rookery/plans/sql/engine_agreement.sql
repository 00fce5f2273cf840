SELECT game_id, CAST(count(*) AS BIGINT) AS moves, CAST(count_if(lm = next_best1) AS BIGINT) AS agreed,
  count_if(lm = next_best1) / count(*) AS agreement
FROM move_log WHERE lm IS NOT NULL AND next_best1 IS NOT NULL GROUP BY game_id
