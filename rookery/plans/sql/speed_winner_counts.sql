-- uses: feed
SELECT speed, winner, CAST(count(*) AS BIGINT) AS games FROM summaries GROUP BY speed, winner
