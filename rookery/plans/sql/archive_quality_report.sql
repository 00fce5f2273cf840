-- uses: archive
, flags AS (
  SELECT *,
    (Event IS NULL OR White IS NULL OR Black IS NULL OR Result IS NULL OR UTCDate IS NULL OR UTCTime IS NULL
     OR WhiteElo IS NULL OR BlackElo IS NULL OR ECO IS NULL OR Opening IS NULL OR TimeControl IS NULL
     OR Termination IS NULL OR AN IS NULL) AS incomplete
  FROM game_archive
), kept_rows AS (
  SELECT * FROM flags WHERE NOT incomplete AND lower(trim(Event)) <> 'correspondence'
)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM game_archive) AS rows_read,
  (SELECT CAST(count(*) AS BIGINT) FROM game_archive)
    - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM game_archive)) AS repeated_rows,
  (SELECT CAST(count_if(incomplete) AS BIGINT) FROM flags) AS incomplete_rows,
  (SELECT CAST(count_if(NOT incomplete AND lower(trim(Event)) = 'correspondence') AS BIGINT) FROM flags)
    AS correspondence_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM kept_rows) AS kept_rows,
  (SELECT CAST(count_if(TRY_CAST(WhiteElo AS INTEGER) IS NULL OR TRY_CAST(BlackElo AS INTEGER) IS NULL) AS BIGINT)
   FROM kept_rows) AS unreadable_rating_rows,
  (SELECT CAST(count_if(DayPart = 'None') AS BIGINT) FROM cleaned) AS unreadable_time_rows,
  (SELECT CAST(count_if(Event NOT IN ('blitz', 'bullet', 'classical')) AS BIGINT) FROM cleaned) AS other_type_rows
