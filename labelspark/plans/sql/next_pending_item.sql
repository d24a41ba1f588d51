-- Next item without a complete row after each item, wrapping around.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1), done AS (SELECT annotator_id, original_index FROM resumed WHERE (mentions_wildfire_label IS NOT NULL AND mentions_wildfire_label NOT IN ('', 'None') AND evacuation_notice_label IS NOT NULL AND evacuation_notice_label NOT IN ('', 'None') AND severity_label IS NOT NULL AND severity_label NOT IN ('', 'None'))),
a AS (SELECT email, 'user_' || substr(md5(email), 1, 8) AS annotator_id FROM annotators),
p AS (SELECT a.email, s.original_index, d.original_index IS NULL AS pending
      FROM a CROSS JOIN segments s
      LEFT JOIN done d ON d.annotator_id = a.annotator_id AND d.original_index = s.original_index)
SELECT email, original_index,
       coalesce(min(CASE WHEN pending THEN original_index END) OVER (PARTITION BY email ORDER BY original_index ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
                min(CASE WHEN pending THEN original_index END) OVER (PARTITION BY email))::BIGINT AS next_index
FROM p
