-- Occurrences of each comma-split, trimmed feature per annotator.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1),
items AS (SELECT annotator_id, trim(unnest(string_split(topics_features, ','))) AS feature FROM resumed WHERE topics_features IS NOT NULL)
SELECT annotator_id, feature, count(*)::BIGINT AS count FROM items WHERE feature <> '' GROUP BY ALL
