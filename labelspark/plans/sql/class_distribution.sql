-- Label counts per (annotator, classification task), ranked most frequent first.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1), labels AS (SELECT * FROM resumed),
cells AS (
  SELECT annotator_id, 'mentions_wildfire_label' AS task, mentions_wildfire_label AS label FROM labels
  UNION ALL SELECT annotator_id, 'evacuation_notice_label', evacuation_notice_label FROM labels
  UNION ALL SELECT annotator_id, 'severity_label', severity_label FROM labels
),
counts AS (SELECT annotator_id, task, label, count(*)::BIGINT AS count FROM cells WHERE label IS NOT NULL AND label <> '' GROUP BY ALL)
SELECT annotator_id, task, label, count,
       row_number() OVER (PARTITION BY annotator_id, task ORDER BY count DESC, label)::INTEGER AS rank
FROM counts
