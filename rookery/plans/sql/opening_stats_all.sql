-- uses: archive
SELECT * FROM report_all
