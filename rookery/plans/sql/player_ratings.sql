-- uses: archive
SELECT ELO, Name FROM (SELECT DISTINCT WhiteElo AS ELO, White AS Name FROM cleaned)
UNION ALL
SELECT ELO, Name FROM (SELECT DISTINCT BlackElo AS ELO, Black AS Name FROM cleaned)
