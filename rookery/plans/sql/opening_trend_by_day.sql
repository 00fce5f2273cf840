-- uses: archive
SELECT day, game_type, ECO, games, games / sum(games) OVER (PARTITION BY day, game_type) AS share
FROM (
  SELECT CAST(try_strptime(UTCDate, '%Y.%m.%d') AS DATE) AS day, Event AS game_type, ECO,
    CAST(count(*) AS BIGINT) AS games
  FROM typed WHERE try_strptime(UTCDate, '%Y.%m.%d') IS NOT NULL
  GROUP BY 1, 2, 3
)
