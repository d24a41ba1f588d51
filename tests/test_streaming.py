"""The label stream equals the batch fold however edits are split or replayed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labelspark.operators import edits as E
from labelspark.plans import jobs
from labelspark.streaming.edits import LabelStream, edit_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_parts(edits, folder, bounds):
    """Write edits as files in received_at order; part k holds bounds[k-1] <= rank < bounds[k]."""
    # A single-partition window is fine for a few thousand test rows.
    ranked = edits.withColumn("_r", F.percent_rank().over(Window.orderBy("received_at", "edit_id")))
    paths = []
    for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        path = os.path.join(folder, f"part-{k:03d}")
        ranked.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_matches_batch(spark, sf001, tmp_path):
    p = jobs.project(spark, sf001)
    edits = spark.read.parquet(f"{sf001}/label_edits.parquet")
    items = spark.read.parquet(f"{sf001}/segments.parquet")
    resumed = jobs.resumed(spark, sf001)
    # Replay part of the edits a second time, as a redelivery would.
    replay = edits.where(F.col("edit_id") % 7 == 0)
    source = str(tmp_path / "source")
    os.makedirs(source)
    staging = str(tmp_path / "staging")
    parts = _write_parts(edits.unionByName(replay), staging, [0.0, 0.3, 0.6, 1.01])

    stream = LabelStream(root=str(tmp_path / "stream"), initial=resumed, items=items, tasks=p.tasks)

    def publish(path, name):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(source, f"{name}-{f}"))

    # First run sees one file, the second run (a restart) sees the rest.
    publish(parts[0], "a")
    stream.run(edit_stream(spark, source, edits.schema, files_per_batch=1))
    first_versions = stream.labels(spark).versions()
    publish(parts[1], "b")
    publish(parts[2], "c")
    stream.run(edit_stream(spark, source, edits.schema, files_per_batch=1))
    assert first_versions == [0, 1] and stream.labels(spark).versions() == [0, 1, 2, 3]

    batch = E.fold_edits(resumed, edits, items, p.tasks)
    assert _rows(stream.current(spark).select(*batch.columns)) == _rows(batch)
    quarantined = stream.quarantined(spark)
    want = E.quarantine_edits(edits, items, p.tasks)
    assert _rows(quarantined.select(*want.columns)) == _rows(want)


def test_streaming_reports_match_batch(spark, sf0001):
    from labelspark.operators import reports as R
    from labelspark.streaming import jobs as stream_jobs

    p = jobs.project(spark, sf0001)
    current = jobs.current_labels(spark, sf0001)
    annotators = spark.read.parquet(f"{sf0001}/annotators.parquet")
    items = spark.read.parquet(f"{sf0001}/segments.parquet")
    want = R.labeling_progress(annotators, current, items)
    assert _rows(stream_jobs.stream_labeling_progress(spark, sf0001).select(*want.columns)) == _rows(want)
    cols = [t.column for t in p.classification]
    want = R.class_distribution(current, cols, with_rank=False)
    assert _rows(stream_jobs.stream_class_distribution(spark, sf0001).select(*want.columns)) == _rows(want)


def test_stream_hand_cases_across_a_restart(spark, tmp_path):
    import datetime as dt

    from labelspark.project import Task

    tasks = [Task("A", "classification", ("True", "False")), Task("T", "features", ("x", "y"))]
    items = spark.createDataFrame([(0, "zero", None), (1, "one", None)], "original_index long, text string, datetime timestamp_ntz")
    initial = spark.createDataFrame(
        [("user_cdb9d6a1", 1, "saved", None, "True", "x")],
        "annotator_id string, original_index long, text string, datetime timestamp_ntz, a_label string, t_features string",
    )
    schema = "edit_id long, user_email string, original_index long, task string, value string, edited_at timestamp_ntz, received_at timestamp_ntz"

    def at(m):
        return dt.datetime(2025, 1, 6, 0, m)

    source = tmp_path / "source"
    source.mkdir()

    def publish(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        for f in os.listdir(tmp_path / name):
            if f.endswith(".parquet"):
                os.rename(tmp_path / name / f, source / f"{name}-{f}")

    stream = LabelStream(root=str(tmp_path / "stream"), initial=initial, items=items, tasks=tasks)
    # Made-up edits from a made-up login.
    first = [(1, "ana@example.com", 0, "a_label", "True", at(10), at(10)), (2, "ana@example.com", 1, "t_features", "y, x", at(10), at(10))]
    publish("first", first)
    stream.run(edit_stream(spark, str(source), schema))
    publish(
        "second",
        [
            (3, "ana@example.com", 0, "a_label", "False", at(5), at(30)),  # older edit arriving late: loses
            (4, "ana@example.com", 1, "a_label", None, at(20), at(31)),  # newer clearing edit: stores ''
            first[0],  # a replayed copy changes nothing
            (5, "ana@example.com", 9, "a_label", "True", at(40), at(40)),  # unknown item: quarantined
        ],
    )
    stream.run(edit_stream(spark, str(source), schema))
    got = {r.original_index: (r.text, r.a_label, r.t_features) for r in stream.current(spark).collect()}
    assert got == {0: ("zero", "True", ""), 1: ("saved", "", "x, y")}
    assert [r.edit_id for r in stream.quarantined(spark).collect()] == [5]


def test_saved_state_outlives_changed_tables(spark, sf0001, tmp_path):
    from labelspark.operators import reports as R
    from labelspark.streaming import jobs as stream_jobs

    folder = str(tmp_path / "project")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("segments", "saved_labels", "annotators", "project_settings", "label_edits")}
    parts = _write_parts(tables.pop("label_edits"), str(tmp_path / "staging"), [0.0, 0.5, 1.01])
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    os.makedirs(f"{folder}/label_edits.parquet")

    def publish(part, name):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.rename(f"{part}/{f}", f"{folder}/label_edits.parquet/{name}-{f}")

    publish(parts[0], "a")
    stream_jobs.stream_labeling_progress(spark, folder)
    saved = _rows(jobs.save_label_snapshot(spark, folder))
    publish(parts[1], "b")
    # A made-up login that joins the project between the runs.
    new = spark.createDataFrame([("new@example.com",)], "email string")
    tables["annotators"].unionByName(new, allowMissingColumns=True).write.parquet(f"{folder}/new.parquet")
    os.rename(f"{folder}/annotators.parquet", f"{folder}/old.parquet")
    os.rename(f"{folder}/new.parquet", f"{folder}/annotators.parquet")

    got = stream_jobs.stream_labeling_progress(spark, folder)
    want = R.labeling_progress(spark.read.parquet(f"{folder}/annotators.parquet"), jobs.current_labels(spark, folder), tables["segments"])
    assert "new@example.com" in {row.email for row in got.collect()}
    assert _rows(got.select(*want.columns)) == _rows(want)
    # The initial labels and one version for each of the two batches.
    assert stream_jobs.label_stream(spark, folder).labels(spark).versions() == [0, 1, 2]

    os.rename(f"{folder}/saved_labels.parquet", f"{folder}/old_labels.parquet")
    tables["saved_labels"].limit(0).write.parquet(f"{folder}/saved_labels.parquet")
    assert _rows(jobs.save_label_snapshot(spark, folder)) == saved


def test_three_batches_and_a_restart_keep_every_report_current(spark, sf0001, tmp_path):
    """Reports, labels and quarantine after each batch equal those of the edits so far."""
    from labelspark.operators import queues as Q
    from labelspark.operators import reports as R
    from labelspark.streaming import jobs as stream_jobs

    folder = str(tmp_path / "project")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("segments", "saved_labels", "annotators", "project_settings", "label_edits")}
    parts = _write_parts(tables["label_edits"], str(tmp_path / "staging"), [0.0, 0.2, 0.5, 1.01])
    for name in ("segments", "saved_labels", "annotators", "project_settings"):
        tables[name].write.parquet(f"{folder}/{name}.parquet")
    edits = f"{folder}/label_edits.parquet"
    os.makedirs(edits)
    tasks = jobs.project(spark, folder).tasks
    columns = [t.column for t in tasks if t.kind == "classification"]
    sizes = []
    for number, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.rename(f"{part}/{f}", f"{edits}/{number}-{f}")
        labels, people, items = jobs.current_labels(spark, folder), tables["annotators"], tables["segments"]
        stream = stream_jobs.label_stream(spark, folder)
        assert _rows(stream.current(spark)) == _rows(labels)
        tally = stream.tally(spark)
        assert _rows(R.labeling_report(people, R.tally_counts(tally), items)) == _rows(R.labeling_progress(people, labels, items))
        assert _rows(tally.where("task is not null")) == _rows(R.class_distribution(labels, columns, with_rank=False))
        assert _rows(Q.queue_report(people, items, stream.queues(spark), items.count())) == _rows(Q.work_queue(people, items, labels, columns))
        want = E.quarantine_edits(spark.read.parquet(edits), items, tasks)
        assert _rows(stream.quarantined(spark)) == _rows(want)
        table = stream.labels(spark)
        assert table.versions() == list(range(number + 2))
        sizes.append(table.changes(number + 1).count())
        assert sizes[-1] == table.changes(number + 1).join(spark.read.parquet(f"{table.root.removesuffix('/labels')}/cells/v={number + 1:012d}"), ["annotator_id", "original_index"], "left_semi").count()
    assert sizes[0] < labels.count()

    # A file that was already read comes back with other rows.
    name = next(f for f in os.listdir(edits) if f.startswith("0-"))
    os.remove(f"{edits}/{name}")
    tables["label_edits"].limit(3).coalesce(1).write.parquet(str(tmp_path / "other"))
    other = next(f for f in os.listdir(tmp_path / "other") if f.endswith(".parquet"))
    os.rename(tmp_path / "other" / other, f"{edits}/{name}")
    with pytest.raises(ValueError, match="replaced"):
        stream_jobs.stream_label_edits(spark, folder)


def test_a_change_table_merges_compacts_and_ignores_replays(spark, tmp_path):
    from labelspark.sources.changes import ChangeTable

    base = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"), (F.col("id") % 3).cast("string").alias("p"))
    table = ChangeTable(spark, str(tmp_path / "table"), base.schema, ["k"], ["p"], compact_at=0.2)
    assert table.versions() == []
    table.start(base)
    want = {k: "old" for k in range(100)}
    for version, keys in enumerate([range(5), range(3, 9), range(95, 110)], start=1):
        changed = spark.createDataFrame([(k, f"v{version}", str(k % 3)) for k in keys], base.schema)
        assert table.save(changed, version)
        assert not table.save(changed.withColumn("v", F.lit("replayed")), version)
        want |= {k: f"v{version}" for k in keys}
        assert {r.k: r.v for r in table.read().collect()} == want
        assert table.read().count() == len(want)
    assert sorted(p for p in os.listdir(table.root) if p.startswith("base")) == ["base=000000000000", "base=000000000003"]
    assert {r.v for r in table.read(1).where("k < 9").collect()} == {"v1", "old"}
    assert {r.k: r.v for r in table.read(2, keys=spark.createDataFrame([(4,), (50,), (999,)], "k long")).collect()} == {4: "v2", 50: "old"}


def test_a_single_large_change_is_not_written_again(spark, tmp_path):
    from labelspark.sources.changes import ChangeTable

    rows = lambda n, v: spark.range(n).select(F.col("id").alias("k"), F.lit(v).alias("v"))
    table = ChangeTable(spark, str(tmp_path / "table"), rows(1, "").schema, ["k"])
    table.start(rows(10, "old"))
    table.save(rows(100, "new"), 1)
    assert sorted(p for p in os.listdir(table.root) if p.startswith("base")) == ["base=000000000000"]
    assert _rows(table.read()) == [(k, "new") for k in range(100)]
    table.save(rows(2, "newer"), 2)
    assert sorted(p for p in os.listdir(table.root) if p.startswith("base")) == ["base=000000000000", "base=000000000002"]
    assert _rows(table.read()) == [(k, "newer" if k < 2 else "new") for k in range(100)]
