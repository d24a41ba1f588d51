-- Per annotator and day with valid edits, the items complete at its end, found anew for every day from all edits until then.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1), edits AS (SELECT DISTINCT * FROM label_edits),
checked AS (
  SELECT e.*, 'user_' || substr(md5(user_email), 1, 8) AS annotator_id,
    CASE WHEN e.original_index NOT IN (SELECT original_index FROM segments) THEN 'unknown_item'
         WHEN task NOT IN ('mentions_wildfire_label', 'evacuation_notice_label', 'severity_label', 'topics_features') THEN 'unknown_task'
         WHEN task IN ('mentions_wildfire_label', 'evacuation_notice_label') AND NOT (value IS NULL OR value = '' OR value IN ('True', 'False')) THEN 'unknown_label'
         WHEN task = 'severity_label' AND NOT (value IS NULL OR value = '' OR value IN ('none', 'minor', 'major', 'extreme')) THEN 'unknown_label'
    END AS reason
  FROM edits e),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
days AS (SELECT DISTINCT annotator_id, edited_at::DATE AS day FROM valid),
columns AS (SELECT unnest(['mentions_wildfire_label', 'evacuation_notice_label', 'severity_label']) AS task),
saved AS (
  SELECT annotator_id, original_index, task,
         CASE task WHEN 'mentions_wildfire_label' THEN mentions_wildfire_label WHEN 'evacuation_notice_label' THEN evacuation_notice_label ELSE severity_label END AS value,
         TIMESTAMP '1900-01-01' AS edited_at, -1 AS edit_id
  FROM resumed, columns),
changes AS (
  SELECT * FROM saved
  UNION ALL SELECT annotator_id, original_index, task, coalesce(value, ''), edited_at, edit_id FROM valid WHERE task <> 'topics_features'),
moments AS (SELECT annotator_id, day, day AS until FROM days UNION ALL SELECT annotator_id, day, day - 1 FROM days),
cells AS (
  SELECT m.annotator_id, m.day, m.until, original_index, task, arg_max(struct_pack(v := value), (edited_at, edit_id)).v AS value
  FROM moments m JOIN changes c ON c.annotator_id = m.annotator_id AND c.edited_at::DATE <= m.until GROUP BY ALL),
complete AS (
  SELECT annotator_id, day, until::DATE AS until, original_index FROM cells
  GROUP BY ALL HAVING count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN ('', 'None')) = 3),
compared AS (
  SELECT annotator_id, day, original_index, bool_or(until = day) AS now, bool_or(until < day) AS before FROM complete GROUP BY ALL)
SELECT annotator_id, day, count(*) FILTER (WHERE now) AS complete, count(*) FILTER (WHERE now AND NOT before) AS finished,
       count(*) FILTER (WHERE before AND NOT now) AS reopened
FROM days LEFT JOIN compared USING (annotator_id, day) GROUP BY annotator_id, day
