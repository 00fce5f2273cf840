-- uses: archive
, sides AS (
  SELECT White AS Name, Result = '1-0' AS won, Result = '0-1' AS lost FROM cleaned WHERE Event = 'blitz'
  UNION ALL
  SELECT Black AS Name, Result = '0-1' AS won, Result = '1-0' AS lost FROM cleaned WHERE Event = 'blitz'
), rec AS (
  SELECT Name, CAST(count_if(won) AS BIGINT) AS won_games, CAST(count_if(lost) AS BIGINT) AS lost_games,
    CAST(count(*) AS BIGINT) AS played_games
  FROM sides GROUP BY Name
)
SELECT CAST(pos AS INTEGER) AS pos, Name, won_games, lost_games, played_games FROM (
  SELECT *, row_number() OVER (ORDER BY won_games DESC, lost_games ASC, Name ASC) AS pos FROM rec
) WHERE pos <= 10
