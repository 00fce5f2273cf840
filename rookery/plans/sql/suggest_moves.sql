-- uses: feed
SELECT m.feed_id, m.seq, m.prev_fen, b.next_best1, b.next_best2 FROM moves m LEFT JOIN best b ON m.prev_fen = b.fen
