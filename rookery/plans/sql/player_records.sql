-- uses: archive
SELECT White AS Name, CAST(count(*) AS BIGINT) AS played_games,
  CAST(count_if(Result = '1-0') AS BIGINT) AS won_games,
  CAST(count_if(Result = '0-1') AS BIGINT) AS lost_games
FROM cleaned WHERE Event = 'blitz' GROUP BY White
