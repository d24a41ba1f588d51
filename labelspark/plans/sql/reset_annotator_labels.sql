-- Resumed rows except those of annotators marked inactive.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1)
SELECT * FROM resumed WHERE annotator_id NOT IN (SELECT 'user_' || substr(md5(email), 1, 8) FROM annotators WHERE active = false)
