-- Resumed rows except those of items whose text is missing or blank.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1),
blank AS (SELECT original_index FROM segments WHERE text IS NULL OR regexp_full_match(text, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))
SELECT * FROM resumed WHERE original_index NOT IN (SELECT original_index FROM blank)
