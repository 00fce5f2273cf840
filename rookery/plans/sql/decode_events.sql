-- uses: feed
SELECT feed_id, seq, ts, game_id, fen, speed, status_id, status_name, winner FROM events
