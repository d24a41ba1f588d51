-- Positions 100 up to, not including, 1100.
SELECT original_index, text, datetime, station FROM segments WHERE original_index >= 100 AND original_index < 1100
