-- True and false counts and percentages per sampling flag over eligible rows.
WITH eligible AS (SELECT * FROM segments WHERE mentions_wildfire IS NOT NULL AND evacuation_notice IS NOT NULL AND air_quality_alert IS NOT NULL),
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE mentions_wildfire) AS t1,
             count(*) FILTER (WHERE evacuation_notice) AS t2, count(*) FILTER (WHERE air_quality_alert) AS t3 FROM eligible),
f AS (SELECT 'mentions_wildfire' AS flag, total, t1 AS t FROM c
      UNION ALL SELECT 'evacuation_notice', total, t2 FROM c
      UNION ALL SELECT 'air_quality_alert', total, t3 FROM c)
SELECT flag, total::BIGINT AS total, t::BIGINT AS true_count, (total - t)::BIGINT AS false_count,
       CASE WHEN total = 0 THEN NULL ELSE round_even(100.0 * t / total, 1) END::DOUBLE AS true_pct,
       CASE WHEN total = 0 THEN NULL ELSE round_even(100.0 * (total - t) / total, 1) END::DOUBLE AS false_pct
FROM f
