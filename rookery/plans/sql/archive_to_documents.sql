-- uses: archive
SELECT 'day_part_games_stats' AS collection, CAST(count(DISTINCT DayPart) AS BIGINT) AS documents FROM typed
UNION ALL
SELECT 'openings_played_' || t.game_type, CAST(count(r.ECO) AS BIGINT)
FROM (VALUES ('blitz'), ('bullet'), ('classical')) AS t(game_type) LEFT JOIN report r ON r.game_type = t.game_type
GROUP BY t.game_type
UNION ALL
SELECT 'ranked_openings', CAST(count(*) AS BIGINT) FROM tier_pairs
