-- Segments whose three sampling flags are all known.
WITH eligible AS (SELECT * FROM segments WHERE mentions_wildfire IS NOT NULL AND evacuation_notice IS NOT NULL AND air_quality_alert IS NOT NULL)
SELECT original_index, mentions_wildfire, evacuation_notice, air_quality_alert FROM eligible
