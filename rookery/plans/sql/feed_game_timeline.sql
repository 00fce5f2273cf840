-- uses: feed
, both_kinds AS (
  SELECT game_id, feed_id, seq, ts, status_name, 1 AS is_event FROM events
  UNION ALL
  SELECT game_id, feed_id, seq, ts, NULL, 0 FROM moves WHERE has_game
)
SELECT game_id, min(feed_id) AS feed_id, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(count_if(is_event = 0) AS BIGINT) AS moves, CAST(count_if(is_event = 1) AS BIGINT) AS events,
  arg_max(status_name, CASE WHEN is_event = 1 THEN seq END) AS final_status,
  arg_max(status_name, CASE WHEN is_event = 1 THEN seq END) <> 'started' AS ended
FROM both_kinds GROUP BY game_id HAVING max(is_event) = 1
