-- Resumed rows per annotator, out of all segments, with the percentage.
WITH resumed AS (SELECT * FROM saved_labels QUALIFY row_number() OVER (PARTITION BY annotator_id, original_index ORDER BY file_row) = 1),
per AS (SELECT annotator_id, count(*) AS n FROM resumed GROUP BY annotator_id),
tot AS (SELECT count(*) AS total_items FROM segments)
SELECT a.email, 'user_' || substr(md5(email), 1, 8) AS annotator_id, coalesce(per.n, 0)::BIGINT AS touched,
       tot.total_items::BIGINT AS total_items,
       round_even(100.0 * coalesce(per.n, 0) / tot.total_items, 1)::DOUBLE AS percent
FROM annotators a LEFT JOIN per ON per.annotator_id = 'user_' || substr(md5(email), 1, 8) CROSS JOIN tot
