-- uses: archive
SELECT Event AS game_type, PlayersRank, ECO, CAST(count(*) AS BIGINT) AS played_times,
  CAST(count_if(Result = '1-0') AS BIGINT) AS white_wins,
  CAST(count_if(Result = '0-1') AS BIGINT) AS black_wins,
  CAST(count_if(Result = '1/2-1/2') AS BIGINT) AS draw_count,
  count_if(Result = '1-0') / count(*) AS white_success_rate,
  count_if(Result = '0-1') / count(*) AS black_success_rate
FROM typed GROUP BY Event, PlayersRank, ECO
