-- uses: archive
SELECT game_type, bucket, CAST(count(*) AS BIGINT) AS games,
  CAST(count_if(Result = '1-0') AS BIGINT) AS white_wins,
  CAST(count_if(Result = '1/2-1/2') AS BIGINT) AS draws,
  CAST(count_if(Result = '0-1') AS BIGINT) AS black_wins,
  (count_if(Result = '1-0') + 0.5 * count_if(Result = '1/2-1/2')) / count(*) AS white_score
FROM (
  SELECT Event AS game_type, Result,
    CAST(floor((TRY_CAST(WhiteElo AS INTEGER) - TRY_CAST(BlackElo AS INTEGER)) / 100) * 100 AS INTEGER) AS bucket
  FROM typed WHERE TRY_CAST(WhiteElo AS INTEGER) IS NOT NULL AND TRY_CAST(BlackElo AS INTEGER) IS NOT NULL
) GROUP BY game_type, bucket
