-- uses: archive
SELECT game_type, ECO, Opening, played_times, time_forfeit, time_forfeit_rate,
  CAST(rank() OVER (PARTITION BY game_type ORDER BY time_forfeit_rate DESC) AS INTEGER) AS rank
FROM report
