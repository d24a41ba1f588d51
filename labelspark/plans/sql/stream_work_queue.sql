-- Pending and complete counts and the first pending item over the current labels.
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
winners AS (
  SELECT *, CASE WHEN task = 'topics_features'
                 THEN array_to_string(list_filter(['weather', 'traffic', 'health', 'schools', 'crime', 'sports'],
                        lambda v: list_contains(list_transform(string_split(coalesce(value, ''), ','), lambda x: trim(x)), v)), ', ')
                 ELSE coalesce(value, '') END AS stored
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index, task ORDER BY edited_at DESC, edit_id DESC) = 1),
upd AS (
  SELECT annotator_id, original_index,
         bool_or(task = 'mentions_wildfire_label') AS e1, max(stored) FILTER (WHERE task = 'mentions_wildfire_label') AS v1,
         bool_or(task = 'evacuation_notice_label') AS e2, max(stored) FILTER (WHERE task = 'evacuation_notice_label') AS v2,
         bool_or(task = 'severity_label') AS e3, max(stored) FILTER (WHERE task = 'severity_label') AS v3,
         bool_or(task = 'topics_features') AS e4, max(stored) FILTER (WHERE task = 'topics_features') AS v4
  FROM winners WHERE true GROUP BY annotator_id, original_index),
folded AS (
  SELECT coalesce(r.annotator_id, u.annotator_id) AS annotator_id, coalesce(r.original_index, u.original_index) AS original_index,
         CASE WHEN r.annotator_id IS NOT NULL THEN r.datetime ELSE s.datetime END AS datetime,
         CASE WHEN r.annotator_id IS NOT NULL THEN r.text ELSE s.text END AS text,
         CASE WHEN u.e1 THEN u.v1 WHEN r.annotator_id IS NOT NULL THEN r.mentions_wildfire_label ELSE '' END AS mentions_wildfire_label,
         CASE WHEN u.e2 THEN u.v2 WHEN r.annotator_id IS NOT NULL THEN r.evacuation_notice_label ELSE '' END AS evacuation_notice_label,
         CASE WHEN u.e3 THEN u.v3 WHEN r.annotator_id IS NOT NULL THEN r.severity_label ELSE '' END AS severity_label,
         CASE WHEN u.e4 THEN u.v4 WHEN r.annotator_id IS NOT NULL THEN r.topics_features ELSE '' END AS topics_features
  FROM resumed r
  FULL OUTER JOIN upd u ON r.annotator_id = u.annotator_id AND r.original_index = u.original_index
  LEFT JOIN segments s ON s.original_index = u.original_index)
, done AS (SELECT annotator_id, original_index FROM folded WHERE (mentions_wildfire_label IS NOT NULL AND mentions_wildfire_label NOT IN ('', 'None') AND evacuation_notice_label IS NOT NULL AND evacuation_notice_label NOT IN ('', 'None') AND severity_label IS NOT NULL AND severity_label NOT IN ('', 'None')) AND original_index IN (SELECT original_index FROM segments)),
a AS (SELECT email, 'user_' || substr(md5(email), 1, 8) AS annotator_id FROM annotators),
tot AS (SELECT count(*) AS n FROM segments)
SELECT a.email, a.annotator_id,
       (tot.n - (SELECT count(*) FROM done d WHERE d.annotator_id = a.annotator_id))::BIGINT AS pending_count,
       (SELECT count(*) FROM done d WHERE d.annotator_id = a.annotator_id)::BIGINT AS complete_count,
       (SELECT min(s.original_index) FROM segments s
         WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.annotator_id = a.annotator_id AND d.original_index = s.original_index))::BIGINT AS first_pending
FROM a CROSS JOIN tot
