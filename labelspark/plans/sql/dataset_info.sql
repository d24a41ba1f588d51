-- Row and top-level column counts of segments.
SELECT count(*)::BIGINT AS n_rows, 10::INTEGER AS n_columns FROM segments
