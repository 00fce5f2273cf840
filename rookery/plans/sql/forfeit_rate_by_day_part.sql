-- uses: archive
SELECT Event AS game_type, DayPart, CAST(count(*) AS BIGINT) AS games,
  CAST(count_if(Termination = 'time forfeit') AS BIGINT) AS time_forfeit,
  count_if(Termination = 'time forfeit') / count(*) AS time_forfeit_rate
FROM typed GROUP BY Event, DayPart
