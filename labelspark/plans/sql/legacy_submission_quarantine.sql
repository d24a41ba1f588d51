-- Legacy saves with a class label outside the vocabulary, each once.
SELECT DISTINCT *, 'unknown_label' AS reason FROM row_submissions
WHERE label_classification IS NOT NULL AND label_classification NOT IN ('', 'relevant', 'not_relevant', 'unsure')
