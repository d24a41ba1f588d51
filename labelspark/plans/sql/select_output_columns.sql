-- The configured output columns that exist: datetime, text.
SELECT original_index, datetime, text FROM segments
