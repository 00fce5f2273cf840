-- uses: archive
SELECT * FROM report
