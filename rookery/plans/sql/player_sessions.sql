-- uses: archive
, starts AS (
  SELECT *, strptime(UTCDate || ' ' || UTCTime, '%Y.%m.%d %H:%M:%S') AS start_at
  FROM typed WHERE DayPart <> 'None' AND regexp_full_match(UTCDate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
), entries AS (
  SELECT White AS Name, start_at, Result = '1-0' AS won, Result = '0-1' AS lost FROM starts
  UNION ALL SELECT Black, start_at, Result = '0-1', Result = '1-0' FROM starts
), marked AS (
  SELECT *, coalesce(start_at - lag(start_at) OVER (PARTITION BY Name ORDER BY start_at) > INTERVAL 60 MINUTE, true) AS opens FROM entries
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY Name ORDER BY start_at ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT Name, min(start_at) AS first_start, max(start_at) AS last_start, count(*) AS games,
  CAST(count_if(won) AS BIGINT) AS won_games, CAST(count_if(lost) AS BIGINT) AS lost_games
FROM numbered GROUP BY Name, session
