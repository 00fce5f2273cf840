-- uses: archive
SELECT ECO, CAST(count(DISTINCT Opening) AS BIGINT) AS names, CAST(count(*) AS BIGINT) AS games,
  min(Opening) AS Opening
FROM cleaned GROUP BY ECO
