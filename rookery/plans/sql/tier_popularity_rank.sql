-- uses: archive
SELECT g.PlayersRank, g.ECO, d.Opening, g.games,
  CAST(rank() OVER (PARTITION BY g.PlayersRank ORDER BY g.games DESC) AS INTEGER) AS rank
FROM (SELECT PlayersRank, ECO, CAST(count(*) AS BIGINT) AS games FROM typed GROUP BY PlayersRank, ECO) g
JOIN dim d ON g.ECO = d.ECO
