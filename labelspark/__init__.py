"""labelspark: the data work behind text annotation, as Spark jobs.

Draw reproducible review samples with minimum counts for rare classes,
prepare whole corpora for reviewers, fold batches or streams of label edits
into per-annotator label tables, report progress and label distributions,
and exchange data as Parquet, Feather, CSV and JSON.
"""

__version__ = "0.1.0"
