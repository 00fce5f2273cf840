-- uses: feed
SELECT feed_id, seq, ts, fen, lm, wc, bc FROM msgs WHERE move_ok
