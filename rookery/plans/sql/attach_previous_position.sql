-- uses: feed
SELECT feed_id, seq, fen, lm, prev_fen FROM moves
