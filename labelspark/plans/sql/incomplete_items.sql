-- (annotator, segment) pairs without a complete resumed row.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1), done AS (SELECT annotator_id, original_index FROM resumed WHERE (mentions_wildfire_label IS NOT NULL AND mentions_wildfire_label NOT IN ('', 'None') AND evacuation_notice_label IS NOT NULL AND evacuation_notice_label NOT IN ('', 'None') AND severity_label IS NOT NULL AND severity_label NOT IN ('', 'None'))),
a AS (SELECT email, 'user_' || substr(md5(email), 1, 8) AS annotator_id FROM annotators)
SELECT a.email, a.annotator_id, s.original_index
FROM a CROSS JOIN segments s
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.annotator_id = a.annotator_id AND d.original_index = s.original_index)
