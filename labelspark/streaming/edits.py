"""Folding a stream of label edits into versioned label snapshots.

Two checkpointed streaming queries read the same edit source:

* the fold keeps the winning edit of every cell in Spark's state store (a
  streaming ``max_by`` per cell, update mode), and each micro-batch saves the
  label rows it changed as the version named by the batch id, and brings the
  reports up to date with the difference that these rows make;
* the quarantine appends invalid edits, each once, to a quarantine table.

A cell's winner is the latest ``edited_at`` (ties to the higher ``edit_id``),
so arrival order, batch boundaries and replays cannot change the final
labels: a late edit older than the winner loses and a replayed copy changes
nothing.  A replayed batch finds its version saved and leaves it as it is.  No
watermark is used because a label can be
corrected at any time; the state is one row per edited cell.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelspark.functions.labels import annotator_id
from labelspark.operators import edits as E
from labelspark.operators import reports as R
from labelspark.operators.common import replicate_small
from labelspark.operators.items import lookup_items
from labelspark.operators.queues import item_positions, queue_state
from labelspark.project import Task
from labelspark.sources import snapshots as SN
from labelspark.sources.changes import ChangeTable

ROW = ["annotator_id", "original_index"]


def edit_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Edits arriving as Parquet files under ``path``.

    ``path`` may also name a single file: a file stream source only watches
    folders or glob patterns, so the file is given as a one-name glob.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if os.path.isfile(path):
        parent, name = os.path.split(path)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def cell_winner_stream(edits: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """The running winner of every cell whose edits pass the task and label checks.

    Whether the item exists is checked per batch when the changed cells are
    applied (the same lookup fetches what a first touch copies), so the state
    query joins nothing and never scans the corpus.
    """
    valid = edits.where(E.known_task(tasks) & E.label_rule(tasks)).withColumn(
        "annotator_id", annotator_id("user_email")
    )
    return valid.groupBy(*E.CELL).agg(
        F.max_by(F.struct("value", "edit_id", "edited_at"), F.struct("edited_at", "edit_id")).alias("_w")
    )


def _row_updates_from_cells(flat: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Pivot changed cells to one row per (annotator, item), a struct per task."""
    aggs = [
        F.first(F.when(F.col("task") == t.column, F.struct(F.col("value").alias("v"))), ignorenulls=True).alias(
            t.column
        )
        for t in tasks
    ]
    return flat.groupBy(*ROW).agg(*aggs)


@dataclass
class LabelStream:
    """Where a label stream keeps its state and output.

    ``root`` holds ``labels/`` (the label table, see
    :class:`~labelspark.sources.changes.ChangeTable`; version 0 is the initial
    one and each batch adds a version), ``cells/`` (the cells each batch
    changed), ``tally/`` and ``queue/`` (what the reports count, one version per
    batch), ``quarantine/`` (one folder per batch), ``checkpoints/`` and
    ``inputs/`` (the input files seen).  Running again with the same root
    resumes where the previous run stopped.
    """

    root: str
    initial: DataFrame  # the resumed labels the stream starts from
    items: DataFrame
    tasks: Sequence[Task]
    copy_columns: Sequence[str] = ("datetime", "text")

    @property
    def class_columns(self) -> list[str]:
        return [t.column for t in self.tasks if t.kind == "classification"]

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/quarantine"

    def labels(self, spark: SparkSession) -> ChangeTable:
        start = self._initial()
        return ChangeTable(spark, f"{self.root}/labels", start.schema, ROW, partition_by=ROW[:1])

    def _initial(self) -> DataFrame:
        start = self.initial
        names = [*ROW, *self.copy_columns, *[t.column for t in self.tasks]]
        missing = {c: F.lit(None).cast("string") for c in names if c not in start.columns}
        return start.withColumns(missing).select(*names)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest saved labels (the initial labels before any batch)."""
        table = self.labels(spark)
        return table.read() if table.versions() else self._initial()

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        spark, table, version = changed.sparkSession, self.labels(changed.sparkSession), batch_id + 1
        table.start(self._initial())
        # The changed cells feed several actions; they are written once (a
        # record of what each batch changed) and read back from the files.
        flat = changed.select(*E.CELL, F.col("_w.value").alias("value"), "_w.edit_id", "_w.edited_at")
        path = SN.save_snapshot(flat, f"{self.root}/cells", version=version, partition_by=(), allow_empty=True)
        cells = spark.read.schema(flat.schema).parquet(path)
        # Cells of items that do not exist are dropped here.
        known = cells.join(lookup_items(self.items, cells), "original_index", "left_semi")
        updates, applied = _row_updates_from_cells(known, self.tasks), [t.column for t in self.tasks]
        found, before = lookup_items(self.items, cells, self.copy_columns), table.read(version - 1, keys=known)
        table.save(E.combine_updates(before, updates, found, self.tasks, applied, self.copy_columns), version)
        self._update_reports(table, version)

    def _update_reports(self, table: ChangeTable, version: int) -> None:
        """Add to the saved counts what the batch's rows change in them."""
        spark, after = table.spark, table.changes(version)
        tally = R.label_tally(after, self.class_columns)
        earlier = SN.latest_snapshot(spark, f"{self.root}/tally", before=version)
        if earlier is None:
            tally = R.label_tally(table.read(version), self.class_columns)
        else:
            gone = R.label_tally(table.read(version - 1, keys=after), self.class_columns).withColumn("n", -F.col("n"))
            sums = earlier.unionByName(tally).unionByName(gone).groupBy("annotator_id", "task", "label").agg(F.sum("n").alias("n"))
            tally = sums.where(F.col("n") != 0)
        SN.save_snapshot(tally, f"{self.root}/tally", version=version, partition_by=(), allow_empty=True)

        positions, total = item_positions(self.items), self.items.count()
        queues = SN.latest_snapshot(spark, f"{self.root}/queue", before=version)
        people = after.select("annotator_id").distinct()
        labels = table.read(version)
        if queues is None or queues.where(F.col("total_items") != total).count():
            state = queue_state(labels, positions, total, self.class_columns)
        else:
            # Only annotators with changed rows get a new first item; a base is divided by annotator.
            own = labels.join(replicate_small(people), "annotator_id", "left_semi")
            state = queue_state(own, positions, total, self.class_columns)
            state = state.unionByName(queues.drop("total_items").join(people, "annotator_id", "left_anti"))
        state = state.withColumn("total_items", F.lit(total).cast("long"))
        SN.save_snapshot(state, f"{self.root}/queue", version=version, partition_by=(), allow_empty=True)

    def tally(self, spark: SparkSession) -> DataFrame:
        """Label counts after the newest batch, as :func:`~labelspark.operators.reports.label_tally` gives them."""
        saved = SN.latest_snapshot(spark, f"{self.root}/tally")
        return R.label_tally(self.current(spark), self.class_columns) if saved is None else saved

    def queues(self, spark: SparkSession) -> DataFrame:
        """Per annotator, complete items and the first pending one, worked out anew if items came since."""
        saved, total = SN.latest_snapshot(spark, f"{self.root}/queue"), self.items.count()
        if saved is None or saved.where(F.col("total_items") != total).count():
            return queue_state(self.current(spark), item_positions(self.items), total, self.class_columns)
        return saved.drop("total_items")

    def check_inputs(self, spark: SparkSession, paths: dict[str, str]) -> None:
        """Refuse to go on if an input file was replaced since an earlier run.

        What a replaced file said is already part of the labels and can't be
        taken back. New files are fine, and so is removing those already read.
        """
        fields = "name string, stamp string"
        stamps = {f"{name}/{file}": stamp for name, path in paths.items() for file, stamp in SN.file_stamps(spark, path).items()}
        known = SN.latest_snapshot(spark, f"{self.root}/inputs")
        seen = {row.name: row.stamp for row in known.toLocalIterator()} if known is not None else {}
        changed = sorted(name for name, stamp in stamps.items() if seen.get(name, stamp) != stamp)
        if changed:
            raise ValueError(f"already streamed, but replaced since: {', '.join(changed[:5])}; give the stream another folder to start anew")
        if not stamps.keys() <= seen.keys():
            rows = spark.createDataFrame(sorted((seen | stamps).items()), fields)
            SN.save_snapshot(rows.coalesce(1), f"{self.root}/inputs", partition_by=())

    def _quarantine(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bad = E.quarantine_edits(batch, self.items, self.tasks)
        earlier = [v for v in SN.list_versions(spark, self.quarantine_root) if v < batch_id]
        if earlier:
            seen = spark.read.parquet(*[SN.version_path(self.quarantine_root, v) for v in earlier]).select("edit_id")
            bad = bad.join(seen, "edit_id", "left_anti")
        SN.save_snapshot(bad, self.quarantine_root, version=batch_id, partition_by=(), allow_empty=True)

    def start(self, edits: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        """Start the fold and the quarantine on a streaming DataFrame."""
        fold = cell_winner_stream(edits, self.tasks).writeStream.outputMode("update").foreachBatch(self._apply)
        parts = {"fold": fold, "quarantine": edits.writeStream.foreachBatch(self._quarantine)}
        writers = [w.option("checkpointLocation", f"{self.root}/checkpoints/{name}") for name, w in parts.items()]
        return [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]

    def run(self, edits: DataFrame) -> None:
        """Process everything available now, then stop."""
        for q in self.start(edits, available_now=True):
            q.awaitTermination()

    def quarantined(self, spark: SparkSession) -> DataFrame | None:
        versions = SN.list_versions(spark, self.quarantine_root)
        if not versions:
            return None
        return spark.read.parquet(*[SN.version_path(self.quarantine_root, v) for v in versions])
