-- First saved row per (annotator_id, original_index) in file order.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1)
SELECT * FROM resumed
