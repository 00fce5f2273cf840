-- uses: archive
, firsts AS (
  SELECT game_type, DayPart, running_count AS first_count
  FROM (SELECT *, row_number() OVER (PARTITION BY game_type, DayPart ORDER BY ECO) AS rn FROM running)
  WHERE rn = 1
)
SELECT b.DayPart, b.first_count AS times_played_blitz, u.first_count AS times_played_bullet,
  c.first_count AS times_played_classical, b.first_count + u.first_count + c.first_count AS total_played
FROM (SELECT * FROM firsts WHERE game_type = 'blitz') b
JOIN (SELECT * FROM firsts WHERE game_type = 'bullet') u ON b.DayPart = u.DayPart
JOIN (SELECT * FROM firsts WHERE game_type = 'classical') c ON b.DayPart = c.DayPart
