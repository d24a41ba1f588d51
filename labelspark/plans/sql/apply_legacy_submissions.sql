-- The legacy label table replayed from whole-row saves.
WITH subs AS (SELECT DISTINCT * FROM row_submissions),
usable AS (
  SELECT *, (label_classification IS NULL OR label_classification = '') AND (label_features IS NULL OR label_features = '') AS empty
  FROM subs
  WHERE (label_classification IS NULL OR label_classification IN ('', 'relevant', 'not_relevant', 'unsure'))),
last AS (
  SELECT * FROM usable WHERE NOT (empty AND via = 'navigate')
  QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY submitted_at DESC, submission_id DESC) = 1),
legacy AS (
  SELECT l.annotator_id, l.original_index, s.datetime, s.text,
         CASE WHEN l.label_classification = '' THEN NULL ELSE l.label_classification END AS label_classification,
         array_to_string(list_filter(['weather', 'traffic', 'health', 'schools', 'crime', 'sports'],
             lambda v: list_contains(list_transform(string_split(coalesce(l.label_features, ''), ','), lambda x: trim(x)), v)), ', ') AS label_features,
         l.submission_id
  FROM last l LEFT JOIN segments s ON s.original_index = l.original_index
  WHERE NOT l.empty)
SELECT * FROM legacy
