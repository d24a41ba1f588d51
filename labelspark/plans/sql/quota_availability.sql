-- Eligible positives per sampling flag against the configured minimum of 60.
WITH eligible AS (SELECT * FROM segments WHERE mentions_wildfire IS NOT NULL AND evacuation_notice IS NOT NULL AND air_quality_alert IS NOT NULL)
SELECT 'mentions_wildfire' AS flag, 1 AS priority, count(*) FILTER (WHERE mentions_wildfire)::BIGINT AS available, 60::BIGINT AS minimum,
       greatest(60 - count(*) FILTER (WHERE mentions_wildfire), 0)::BIGINT AS shortfall FROM eligible
UNION ALL
SELECT 'evacuation_notice', 2, count(*) FILTER (WHERE evacuation_notice)::BIGINT, 60::BIGINT,
       greatest(60 - count(*) FILTER (WHERE evacuation_notice), 0)::BIGINT FROM eligible
UNION ALL
SELECT 'air_quality_alert', 3, count(*) FILTER (WHERE air_quality_alert)::BIGINT, 60::BIGINT,
       greatest(60 - count(*) FILTER (WHERE air_quality_alert), 0)::BIGINT FROM eligible
