-- uses: feed
SELECT feed_id, seq, prev_fen, CASE WHEN prev_fen IS NOT NULL THEN CAST(100 * ((length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'P', ''))) - (length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'p', '')))) + 300 * ((length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'N', ''))) - (length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'n', '')))) + 300 * ((length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'B', ''))) - (length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'b', '')))) + 500 * ((length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'R', ''))) - (length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'r', '')))) + 900 * ((length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'Q', ''))) - (length(split_part(prev_fen, ' ', 1)) - length(replace(split_part(prev_fen, ' ', 1), 'q', '')))) AS INTEGER) END AS evaluation FROM moves
