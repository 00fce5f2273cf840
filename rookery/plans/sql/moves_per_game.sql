-- uses: feed
SELECT game_id, CAST(count(*) AS BIGINT) AS moves FROM moves GROUP BY game_id
