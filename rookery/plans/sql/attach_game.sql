-- uses: feed
SELECT feed_id, seq, ts, game_id, fen, lm, wc, bc FROM moves
