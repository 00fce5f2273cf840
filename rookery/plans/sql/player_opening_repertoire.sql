-- uses: archive
SELECT Name, CAST(pos AS INTEGER) AS pos, ECO, games FROM (
  SELECT Name, ECO, games, row_number() OVER (PARTITION BY Name ORDER BY games DESC, ECO) AS pos
  FROM (SELECT White AS Name, ECO, CAST(count(*) AS BIGINT) AS games FROM typed GROUP BY White, ECO)
) WHERE pos <= 3
