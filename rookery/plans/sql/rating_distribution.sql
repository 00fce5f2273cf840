-- uses: archive
SELECT CAST(floor(TRY_CAST(ELO AS INTEGER) / 100) * 100 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS players
FROM (
  SELECT DISTINCT Name, ELO FROM (
    SELECT White AS Name, WhiteElo AS ELO FROM cleaned UNION ALL SELECT Black, BlackElo FROM cleaned)
) WHERE TRY_CAST(ELO AS INTEGER) IS NOT NULL
GROUP BY 1
