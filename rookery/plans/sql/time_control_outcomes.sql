-- uses: archive
SELECT Event AS game_type, TimeControl AS time_control, CAST(count(*) AS BIGINT) AS games,
  CAST(count_if(Result = '1-0') AS BIGINT) AS white_wins,
  CAST(count_if(Result = '0-1') AS BIGINT) AS black_wins,
  CAST(count_if(Result = '1/2-1/2') AS BIGINT) AS draws,
  CAST(count_if(Termination = 'time forfeit') AS BIGINT) AS time_forfeit,
  count_if(Termination = 'time forfeit') / count(*) AS time_forfeit_rate
FROM typed GROUP BY Event, TimeControl
