-- How far each two annotators agree on the items both labeled.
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
  LEFT JOIN segments s ON s.original_index = u.original_index),
cells AS (
  SELECT annotator_id, original_index, unnest([
    {'task': 'mentions_wildfire_label', 'label': CASE WHEN mentions_wildfire_label IN ('True', 'False') THEN mentions_wildfire_label END},
    {'task': 'evacuation_notice_label', 'label': CASE WHEN evacuation_notice_label IN ('True', 'False') THEN evacuation_notice_label END},
    {'task': 'severity_label', 'label': CASE WHEN severity_label IN ('none', 'minor', 'major', 'extreme') THEN severity_label END}], recursive := true)
  FROM folded),
votes AS (SELECT * FROM cells WHERE label IS NOT NULL),
joint AS (
  SELECT a.annotator_id AS annotator_a, b.annotator_id AS annotator_b, a.task, a.label AS x, b.label AS y, count(*) AS n
  FROM votes a JOIN votes b ON a.original_index = b.original_index AND a.task = b.task AND a.annotator_id < b.annotator_id GROUP BY ALL),
totals AS (
  SELECT annotator_a, annotator_b, task, sum(n)::BIGINT AS n, coalesce(sum(n) FILTER (WHERE x = y), 0)::BIGINT AS agreed
  FROM joint GROUP BY ALL),
chance AS (
  SELECT annotator_a, annotator_b, task, sum(a.n * b.n) AS e
  FROM (SELECT annotator_a, annotator_b, task, x AS label, sum(n) AS n FROM joint GROUP BY ALL) a
  JOIN (SELECT annotator_a, annotator_b, task, y AS label, sum(n) AS n FROM joint GROUP BY ALL) b USING (annotator_a, annotator_b, task, label)
  GROUP BY ALL)
SELECT annotator_a, annotator_b, task, n, agreed, 100 * agreed / n AS percent_agreed,
       (n * agreed - coalesce(e, 0))::DOUBLE / nullif(n * n - coalesce(e, 0), 0)::DOUBLE AS kappa
FROM totals LEFT JOIN chance USING (annotator_a, annotator_b, task)
