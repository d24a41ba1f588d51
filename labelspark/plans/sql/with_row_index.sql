-- Gapless positions by air time (nulls last), then original_index.
SELECT original_index, (row_number() OVER (ORDER BY datetime ASC NULLS LAST, original_index) - 1)::BIGINT AS position
FROM segments
