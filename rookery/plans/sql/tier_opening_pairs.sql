-- uses: archive
SELECT ECO, PlayersRank, total_played FROM tier_pairs
