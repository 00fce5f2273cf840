-- uses: archive
SELECT game_type, DayPart, ECO, games, running_count FROM running
