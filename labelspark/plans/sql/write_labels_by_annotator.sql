-- Every saved row, written per annotator and read back.
SELECT * FROM saved_labels
