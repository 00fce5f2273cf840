-- uses: feed
SELECT feed_id, seq, ts, fen, lm FROM moves WHERE NOT has_game
