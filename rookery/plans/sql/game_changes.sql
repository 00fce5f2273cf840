-- uses: feed
SELECT feed_id, seq, ts, game_id, status_name FROM (
  SELECT *, lag(game_id) OVER (PARTITION BY feed_id ORDER BY seq) AS prev_game FROM events
) WHERE prev_game IS NULL OR prev_game <> game_id
