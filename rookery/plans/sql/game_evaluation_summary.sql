SELECT game_id, CAST(count(*) AS BIGINT) AS rows, min(played_at) AS first_at, max(played_at) AS last_at,
  min(evaluation) AS min_evaluation, max(evaluation) AS max_evaluation,
  arg_max(evaluation, (played_at, day)) AS final_evaluation
FROM move_log GROUP BY game_id
