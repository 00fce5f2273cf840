-- uses: archive
SELECT game_type, termination, games, games / sum(games) OVER (PARTITION BY game_type) AS share
FROM (SELECT Event AS game_type, Termination AS termination, CAST(count(*) AS BIGINT) AS games
      FROM typed GROUP BY Event, Termination)
