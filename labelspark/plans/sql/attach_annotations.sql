-- Every (annotator, segment) with that annotator's stored cells.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1), a AS (SELECT email, 'user_' || substr(md5(email), 1, 8) AS annotator_id FROM annotators)
SELECT a.email, a.annotator_id, s.original_index, r.annotator_id IS NOT NULL AS touched,
       r.mentions_wildfire_label, r.evacuation_notice_label, r.severity_label, r.topics_features
FROM a CROSS JOIN segments s
LEFT JOIN resumed r ON r.annotator_id = a.annotator_id AND r.original_index = s.original_index
