-- Received, valid, winning, superseded, quarantined and late edits per annotator.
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
  QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index, task ORDER BY edited_at DESC, edit_id DESC) = 1),
lost AS (SELECT v.annotator_id, v.received_at > w.received_at AS late
         FROM valid v JOIN winners w USING (annotator_id, original_index, task) WHERE v.edit_id <> w.edit_id),
c AS (SELECT annotator_id, count(*) AS received, count(*) FILTER (WHERE reason IS NULL) AS valid FROM checked GROUP BY 1),
w AS (SELECT annotator_id, count(*) AS winners FROM winners GROUP BY 1),
l AS (SELECT annotator_id, count(*) AS superseded, count(*) FILTER (WHERE late) AS late FROM lost GROUP BY 1)
SELECT c.annotator_id, c.received::BIGINT AS received, c.valid::BIGINT AS valid, coalesce(w.winners, 0)::BIGINT AS winners,
       coalesce(l.superseded, 0)::BIGINT AS superseded, (c.received - c.valid)::BIGINT AS quarantined, coalesce(l.late, 0)::BIGINT AS late
FROM c LEFT JOIN w USING (annotator_id) LEFT JOIN l USING (annotator_id)
