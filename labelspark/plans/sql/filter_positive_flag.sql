-- (flag, original_index) for every eligible row where that flag is true.
WITH eligible AS (SELECT * FROM segments WHERE mentions_wildfire IS NOT NULL AND evacuation_notice IS NOT NULL AND air_quality_alert IS NOT NULL)
SELECT 'mentions_wildfire' AS flag, original_index FROM eligible WHERE mentions_wildfire
UNION ALL SELECT 'evacuation_notice', original_index FROM eligible WHERE evacuation_notice
UNION ALL SELECT 'air_quality_alert', original_index FROM eligible WHERE air_quality_alert
