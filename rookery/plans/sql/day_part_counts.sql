-- uses: archive
SELECT DayPart,
  CAST(count_if(Event = 'blitz') AS BIGINT) AS times_played_blitz,
  CAST(count_if(Event = 'bullet') AS BIGINT) AS times_played_bullet,
  CAST(count_if(Event = 'classical') AS BIGINT) AS times_played_classical,
  CAST(count(*) AS BIGINT) AS total_played
FROM typed GROUP BY DayPart
