-- uses: feed
SELECT game_id, status, moves_num, speed, winner FROM summaries
