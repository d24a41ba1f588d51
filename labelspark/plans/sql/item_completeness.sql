-- Resumed rows marked complete when every classification task has a label.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1)
SELECT annotator_id, original_index, (mentions_wildfire_label IS NOT NULL AND mentions_wildfire_label NOT IN ('', 'None') AND evacuation_notice_label IS NOT NULL AND evacuation_notice_label NOT IN ('', 'None') AND severity_label IS NOT NULL AND severity_label NOT IN ('', 'None')) AS complete FROM resumed
