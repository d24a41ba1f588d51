-- Stored feature strings as lists, without a vocabulary.
SELECT annotator_id, file_row, original_index,
       CASE WHEN topics_features IS NULL OR topics_features IN ('', 'None', 'nan') THEN []::VARCHAR[]
            ELSE list_filter(list_transform(string_split(topics_features, ','), lambda x: trim(x)), lambda x: x <> '') END AS features
FROM saved_labels
