-- Segments with an empty column for each configured task.
SELECT *, '' AS mentions_wildfire_label, '' AS evacuation_notice_label, '' AS severity_label, '' AS topics_features
FROM segments
