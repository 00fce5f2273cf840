-- uses: feed
, windowed AS (
  SELECT game_id, is_correct, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start, count(*) AS n
  FROM checked_moves GROUP BY 1, 2, 3
)
SELECT game_id, is_correct, window_start, CAST(chunk AS INTEGER) AS chunk,
  CAST(least(15, n - (chunk - 1) * 15) AS BIGINT) AS moves
FROM windowed, unnest(range(1, CAST(ceil(n / 15) AS BIGINT) + 1)) AS c(chunk)
