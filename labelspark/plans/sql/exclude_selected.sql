-- Eligible keys not already chosen in any saved label file.
WITH eligible AS (SELECT * FROM segments WHERE mentions_wildfire IS NOT NULL AND evacuation_notice IS NOT NULL AND air_quality_alert IS NOT NULL)
SELECT original_index FROM eligible WHERE original_index NOT IN (SELECT original_index FROM saved_labels)
