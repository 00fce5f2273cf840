-- uses: feed
SELECT feed_id, seq, prev_fen, lm, is_correct FROM checked_moves
