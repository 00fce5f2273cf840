-- uses: archive
, one AS (SELECT ECO, Opening, white_success_rate AS success_rate, played_times FROM report WHERE game_type = 'blitz')
SELECT 'best' AS "end", CAST(pos AS INTEGER) AS pos, ECO, Opening, success_rate, played_times FROM (
  SELECT *, row_number() OVER (ORDER BY success_rate DESC, ECO) AS pos FROM one) WHERE pos <= 10
UNION ALL
SELECT 'worst' AS "end", CAST(pos AS INTEGER) AS pos, ECO, Opening, success_rate, played_times FROM (
  SELECT *, row_number() OVER (ORDER BY success_rate ASC, ECO) AS pos FROM one) WHERE pos <= 10
