-- Chosen legacy features re-encoded in vocabulary order.
WITH s AS (SELECT DISTINCT submission_id, label_features FROM row_submissions)
SELECT submission_id,
       array_to_string(list_filter(['weather', 'traffic', 'health', 'schools', 'crime', 'sports'],
           lambda v: list_contains(list_transform(string_split(coalesce(label_features, ''), ','), lambda x: trim(x)), v)), ', ') AS encoded
FROM s
