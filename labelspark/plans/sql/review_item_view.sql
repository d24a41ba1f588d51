-- Resumed rows with the current segment text and decoded choices.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1)
SELECT r.annotator_id, r.original_index, s.text,
       CASE WHEN mentions_wildfire_label IN ('True', 'False') THEN mentions_wildfire_label END AS wildfire,
       coalesce(list_position(['True', 'False'], mentions_wildfire_label), 0)::INTEGER AS wildfire_pos,
       CASE WHEN evacuation_notice_label IN ('True', 'False') THEN evacuation_notice_label END AS evacuation,
       coalesce(list_position(['True', 'False'], evacuation_notice_label), 0)::INTEGER AS evacuation_pos,
       CASE WHEN severity_label IN ('none', 'minor', 'major', 'extreme') THEN severity_label END AS severity,
       coalesce(list_position(['none', 'minor', 'major', 'extreme'], severity_label), 0)::INTEGER AS severity_pos,
       list_filter(['weather', 'traffic', 'health', 'schools', 'crime', 'sports'],
           lambda v: list_contains(list_transform(string_split(coalesce(topics_features, ''), ','), lambda x: trim(x)), v)) AS topics
FROM resumed r LEFT JOIN segments s ON s.original_index = r.original_index
