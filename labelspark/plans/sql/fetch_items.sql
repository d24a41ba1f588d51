-- Segments at positions that label edits refer to.
SELECT original_index, text, datetime, station, program_origin FROM segments
WHERE original_index IN (SELECT original_index FROM label_edits)
