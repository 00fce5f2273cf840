-- uses: archive
SELECT least(White, Black) AS player_a, greatest(White, Black) AS player_b, CAST(count(*) AS BIGINT) AS games,
  CAST(count_if((White < Black AND Result = '1-0') OR (White > Black AND Result = '0-1')) AS BIGINT) AS a_wins,
  CAST(count_if((White < Black AND Result = '0-1') OR (White > Black AND Result = '1-0')) AS BIGINT) AS b_wins,
  CAST(count_if(Result = '1/2-1/2') AS BIGINT) AS draws
FROM typed WHERE White <> Black
GROUP BY least(White, Black), greatest(White, Black)
