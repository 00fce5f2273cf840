-- Cleaned games and the opening reports, shared by the archive statements.
WITH complete AS (
  SELECT * FROM game_archive
  WHERE Event IS NOT NULL AND White IS NOT NULL AND Black IS NOT NULL AND Result IS NOT NULL
    AND UTCDate IS NOT NULL AND UTCTime IS NOT NULL AND WhiteElo IS NOT NULL AND BlackElo IS NOT NULL
    AND ECO IS NOT NULL AND Opening IS NOT NULL AND TimeControl IS NOT NULL AND Termination IS NOT NULL
    AND AN IS NOT NULL
), normed AS (
  SELECT * REPLACE (lower(trim(Event)) AS Event, lower(trim(Opening)) AS Opening,
                    lower(trim(Termination)) AS Termination)
  FROM complete
), timed AS (
  SELECT *,
    regexp_full_match(UTCTime, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
      AND TRY_CAST(split_part(UTCTime, ':', 1) AS INTEGER) <= 23
      AND TRY_CAST(split_part(UTCTime, ':', 2) AS INTEGER) <= 59
      AND TRY_CAST(split_part(UTCTime, ':', 3) AS INTEGER) <= 59 AS time_ok,
    TRY_CAST(split_part(UTCTime, ':', 1) AS INTEGER) AS hour_of_day
  FROM normed
  WHERE Event <> 'correspondence'
), cleaned AS (
  SELECT * EXCLUDE (time_ok, hour_of_day) REPLACE (
      CASE WHEN contains(Event, 'tournament') THEN split_part(Event, ' ', 1) ELSE Event END AS Event),
    CASE WHEN TRY_CAST(WhiteElo AS INTEGER) >= 1800 AND TRY_CAST(BlackElo AS INTEGER) >= 1800
         THEN 'expert' ELSE 'beginner' END AS PlayersRank,
    CASE WHEN NOT coalesce(time_ok, false) THEN 'None'
         WHEN hour_of_day BETWEEN 6 AND 11 THEN 'morning'
         WHEN hour_of_day BETWEEN 12 AND 20 THEN 'afternoon'
         ELSE 'night' END AS DayPart
  FROM timed
), typed AS (
  SELECT * FROM cleaned WHERE Event IN ('blitz', 'bullet', 'classical')
), dim AS (
  SELECT ECO, min(Opening) AS Opening FROM cleaned GROUP BY ECO
), report_all AS (
  SELECT c.ECO, played_times, black_wins, draw_count, white_wins, time_forfeit, d.Opening, game_type,
    white_wins / played_times AS white_success_rate,
    black_wins / played_times AS black_success_rate,
    time_forfeit / played_times AS time_forfeit_rate
  FROM (
    SELECT Event AS game_type, ECO, CAST(count(*) AS BIGINT) AS played_times,
      CAST(count_if(Result = '0-1') AS BIGINT) AS black_wins,
      CAST(count_if(Result = '1/2-1/2') AS BIGINT) AS draw_count,
      CAST(count_if(Result = '1-0') AS BIGINT) AS white_wins,
      CAST(count_if(Termination = 'time forfeit') AS BIGINT) AS time_forfeit
    FROM typed GROUP BY Event, ECO
  ) c JOIN dim d ON c.ECO = d.ECO
), report AS (
  SELECT * FROM report_all
  WHERE white_wins > 0 AND black_wins > 0 AND draw_count > 0 AND time_forfeit > 0
), popularity AS (
  SELECT b.ECO, b.played_times AS played_blitz, c.played_times AS played_cls, u.played_times AS played_bullet,
    b.played_times + c.played_times + u.played_times AS total_played
  FROM (SELECT * FROM report WHERE game_type = 'blitz') b
  JOIN (SELECT * FROM report WHERE game_type = 'classical') c ON b.ECO = c.ECO
  JOIN (SELECT * FROM report WHERE game_type = 'bullet') u ON b.ECO = u.ECO
), tier_pairs AS (
  SELECT p.ECO, p.PlayersRank, o.total_played
  FROM (SELECT DISTINCT ECO, PlayersRank FROM typed) p JOIN popularity o ON p.ECO = o.ECO
), running AS (
  SELECT game_type, DayPart, ECO, games,
    CAST(sum(games) OVER (PARTITION BY game_type, DayPart ORDER BY ECO
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_count
  FROM (SELECT Event AS game_type, DayPart, ECO, CAST(count(*) AS BIGINT) AS games
        FROM typed GROUP BY Event, DayPart, ECO) g
)
