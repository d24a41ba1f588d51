-- (annotator, segment) pairs with no resumed row.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1), a AS (SELECT email, 'user_' || substr(md5(email), 1, 8) AS annotator_id FROM annotators)
SELECT a.email, a.annotator_id, s.original_index
FROM a CROSS JOIN segments s
WHERE NOT EXISTS (SELECT 1 FROM resumed r WHERE r.annotator_id = a.annotator_id AND r.original_index = s.original_index)
