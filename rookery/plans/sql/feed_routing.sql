-- uses: feed
SELECT feed_id, seq, ts, CASE WHEN is_move THEN 'game-moves' ELSE 'game-events' END AS topic
FROM msgs WHERE NOT malformed
