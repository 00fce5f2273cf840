-- uses: archive
SELECT Event AS game_type, CAST(count(*) AS BIGINT) AS games,
  CAST(count_if(Result = '1-0') AS BIGINT) AS white_wins,
  CAST(count_if(Result = '0-1') AS BIGINT) AS black_wins,
  CASE WHEN count_if(Result = '0-1') > 0 THEN count_if(Result = '1-0') / count_if(Result = '0-1') END
    AS white_black_ratio
FROM typed GROUP BY Event
