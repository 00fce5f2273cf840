-- uses: archive
SELECT *, CAST(row_number() OVER (ORDER BY white_success_rate, ECO) AS INTEGER) AS pos
FROM report WHERE game_type = 'blitz'
