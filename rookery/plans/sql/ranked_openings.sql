-- uses: archive
SELECT t.ECO, t.PlayersRank, t.total_played,
  CAST(rank() OVER (PARTITION BY t.PlayersRank ORDER BY t.total_played) AS INTEGER) AS rank, d.Opening
FROM tier_pairs t JOIN dim d ON t.ECO = d.ECO
