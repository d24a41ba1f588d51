-- Stored single-choice labels decoded against their vocabularies.
SELECT annotator_id, file_row,
       CASE WHEN mentions_wildfire_label IN ('True', 'False') THEN mentions_wildfire_label END AS wildfire,
       coalesce(list_position(['True', 'False'], mentions_wildfire_label), 0)::INTEGER AS wildfire_pos,
       CASE WHEN evacuation_notice_label IN ('True', 'False') THEN evacuation_notice_label END AS evacuation,
       coalesce(list_position(['True', 'False'], evacuation_notice_label), 0)::INTEGER AS evacuation_pos,
       CASE WHEN severity_label IN ('none', 'minor', 'major', 'extreme') THEN severity_label END AS severity,
       coalesce(list_position(['none', 'minor', 'major', 'extreme'], severity_label), 0)::INTEGER AS severity_pos
FROM saved_labels
