-- uses: archive
, starts AS (
  SELECT *,
    CASE WHEN regexp_full_match(UTCTime, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
          AND TRY_CAST(split_part(UTCTime, ':', 1) AS INTEGER) <= 23
          AND TRY_CAST(split_part(UTCTime, ':', 2) AS INTEGER) <= 59
          AND TRY_CAST(split_part(UTCTime, ':', 3) AS INTEGER) <= 59
         THEN CAST(try_strptime(UTCDate, '%Y.%m.%d') AS DATE)
              + to_seconds(TRY_CAST(split_part(UTCTime, ':', 1) AS BIGINT) * 3600
                           + TRY_CAST(split_part(UTCTime, ':', 2) AS BIGINT) * 60
                           + TRY_CAST(split_part(UTCTime, ':', 3) AS BIGINT))
    END AS start_at
  FROM cleaned
), obs AS (
  SELECT White AS Name, TRY_CAST(WhiteElo AS INTEGER) AS rating, start_at FROM starts
  UNION ALL
  SELECT Black AS Name, TRY_CAST(BlackElo AS INTEGER) AS rating, start_at FROM starts
)
SELECT Name, CAST(count(*) AS BIGINT) AS games, CAST(max(start_at) AS TIMESTAMP) AS last_played,
  arg_max(rating, (start_at, rating)) AS rating
FROM obs WHERE rating IS NOT NULL AND start_at IS NOT NULL
GROUP BY Name
