-- The winning valid edit of every edited cell, with its stored value.
WITH edits AS (SELECT DISTINCT * FROM label_edits),
checked AS (
  SELECT e.*, 'user_' || substr(md5(user_email), 1, 8) AS annotator_id,
    CASE WHEN e.original_index NOT IN (SELECT original_index FROM segments) THEN 'unknown_item'
         WHEN task NOT IN ('mentions_wildfire_label', 'evacuation_notice_label', 'severity_label', 'topics_features') THEN 'unknown_task'
         WHEN task IN ('mentions_wildfire_label', 'evacuation_notice_label') AND NOT (value IS NULL OR value = '' OR value IN ('True', 'False')) THEN 'unknown_label'
         WHEN task = 'severity_label' AND NOT (value IS NULL OR value = '' OR value IN ('none', 'minor', 'major', 'extreme')) THEN 'unknown_label'
    END AS reason
  FROM edits e),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
winners AS (
  SELECT *, CASE WHEN task = 'topics_features'
                 THEN array_to_string(list_filter(['weather', 'traffic', 'health', 'schools', 'crime', 'sports'],
                        lambda v: list_contains(list_transform(string_split(coalesce(value, ''), ','), lambda x: trim(x)), v)), ', ')
                 ELSE coalesce(value, '') END AS stored
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index, task ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT annotator_id, original_index, task, stored AS value, stored = '' AS cleared, edit_id, edited_at FROM winners
