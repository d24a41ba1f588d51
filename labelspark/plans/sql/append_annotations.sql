-- Both label layouts stacked by column name.
SELECT original_index, annotator_id, datetime, text, mentions_wildfire_label, evacuation_notice_label, severity_label,
       topics_features, saved_at, file_row, NULL::BIGINT AS submission_id, NULL::VARCHAR AS label_classification,
       NULL::VARCHAR AS label_features, NULL::VARCHAR AS via, NULL::TIMESTAMP AS submitted_at
FROM saved_labels
UNION ALL
SELECT original_index, annotator_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       submission_id, label_classification, label_features, via, submitted_at
FROM row_submissions
