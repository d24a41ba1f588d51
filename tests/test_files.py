"""Sources and sinks: round trips through Feather, CSV, JSON and snapshots."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.ipc as ipc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labelspark.sources import feather as FE
from labelspark.sources import labels_json as LJ
from labelspark.sources import snapshots as SN
from labelspark.sources import text_formats as TF
from labelspark.sources.label_files import load_annotations, resume_label_files


def write_ipc(path, table, batch_rows=2):
    with pa.OSFile(str(path), "wb") as sink, ipc.new_file(sink, table.schema) as w:
        for b in table.to_batches(max_chunksize=batch_rows):
            w.write_batch(b)


def test_feather_reads_odd_arrow_types(spark, tmp_path):
    table = pa.table(
        {
            "original_index": pa.array([0, 1, 2, 3, 4], pa.uint64()),
            "when": pa.array([0, 60_000_000_000, None, 3, 4], pa.timestamp("ns")),
            "station": pa.array(["A", "B", "A", None, "C"]).dictionary_encode(),
            "embedding": pa.array([[1.0, 2.0], None, [], [0.5], [3.25]], pa.list_(pa.float32())),
            "small": pa.array([1, 2, 3, 4, 5], pa.uint8()),
            "note": pa.array(["", None, "multi\nline", "é", "x"]),
        }
    )
    folder = tmp_path / "feather"
    folder.mkdir()
    write_ipc(folder / "a.feather", table)
    write_ipc(folder / "b.feather", table.slice(0, 0))
    df = FE.read_feather(spark, str(folder), split_bytes=1)
    types = dict(df.dtypes)
    assert types["original_index"] == "bigint" and types["when"] == "timestamp_ntz" and types["station"] == "string"
    assert df.rdd.getNumPartitions() >= 3
    rows = sorted(df.collect(), key=lambda r: r.original_index)
    assert [r.station for r in rows] == ["A", "B", "A", None, "C"]
    assert rows[1].when == dt.datetime(1970, 1, 1, 0, 1)
    assert rows[1].embedding is None and rows[2].embedding == []
    assert [r.note for r in rows[:3]] == ["", None, "multi\nline"]


def test_feather_empty_file_gives_schema(spark, tmp_path):
    path = tmp_path / "empty.feather"
    write_ipc(path, pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.string())}))
    df = FE.read_feather(spark, str(path))
    assert df.columns == ["a", "b"] and df.count() == 0


def test_feather_rejects_bad_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FE.read_feather(spark, str(tmp_path / "missing.feather"))
    other = tmp_path / "data.arrow"
    write_ipc(other, pa.table({"a": [1]}))
    with pytest.raises(ValueError):
        FE.read_feather(spark, str(other))


def test_feather_write_per_annotator_round_trip(spark, sf001, tmp_path):
    saved = spark.read.parquet(f"{sf001}/saved_labels.parquet")
    out = str(tmp_path / "export")
    FE.write_feather(saved.repartition(3, "annotator_id"), out, partition_column="annotator_id")
    folders = sorted(p for p in os.listdir(out) if not p.startswith("_"))
    assert folders == sorted(f"annotator_id={r[0]}" for r in saved.select("annotator_id").distinct().collect())
    back = FE.read_feather(spark, out)
    assert back.columns == saved.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, saved.collect()))
    assert FE.write_feather(saved.limit(0), str(tmp_path / "nothing")) is None
    assert not os.path.exists(tmp_path / "nothing")


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [
        (0, 'quoted "x", with comma\nand newline', dt.datetime(2024, 1, 1, 5, 6)),
        (1, "NA", None),
        (2, "True", None),
        (3, "  spaced\t", dt.datetime(2024, 2, 2)),
        (4, "é ß İ", None),
    ]
    df = spark.createDataFrame(rows, "original_index long, text string, datetime timestamp_ntz")
    out = TF.write_csv(df.repartition(2), str(tmp_path / "csv"))
    back = TF.read_csv(spark, out, "original_index long, text string, datetime timestamp_ntz")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_json_records_and_columns(spark, tmp_path):
    (tmp_path / "rec").mkdir()
    with open(tmp_path / "rec" / "a.json", "w") as f:
        json.dump([{"original_index": 1, "text": "é\nx"}, {"original_index": 2, "text": None, "station": "K"}], f, indent=2)
    rec = TF.read_json_records(spark, str(tmp_path / "rec"), "original_index long, text string, station string")
    assert sorted(map(tuple, rec.collect())) == [(1, "é\nx", None), (2, None, "K")]
    (tmp_path / "cols").mkdir()
    with open(tmp_path / "cols" / "a.json", "w") as f:
        json.dump({"text": {"1": "a", "2": None}, "station": {"2": "K"}}, f, ensure_ascii=True)
    with open(tmp_path / "cols" / "b.json", "w") as f:
        json.dump({"text": {"7": "ü"}}, f, ensure_ascii=False)
    cols = TF.read_json_columns(spark, str(tmp_path / "cols"), ["text", "station"])
    assert sorted(map(tuple, cols.collect())) == [(1, "a", None), (2, None, "K"), (7, "ü", None)]


def test_snapshots_version_and_backup(spark, sf001, tmp_path):
    saved = spark.read.parquet(f"{sf001}/saved_labels.parquet")
    root = str(tmp_path / "snap")
    first = SN.save_snapshot(saved.limit(10), root)
    second = SN.save_snapshot(saved, root)
    assert first != second and SN.list_versions(spark, root) == [1, 2]
    assert SN.save_snapshot(saved.limit(0), root) is None
    # A version without _SUCCESS (an unfinished write) is never read.
    os.makedirs(SN.version_path(root, 3))
    latest = SN.latest_snapshot(spark, root, schema=saved.schema, columns=saved.columns)
    assert latest.count() == saved.count()
    backup = SN.latest_snapshot(spark, root, before=2)
    assert backup.count() == 10


def test_partitioned_write_prunes(spark, sf001, tmp_path):
    saved = spark.read.parquet(f"{sf001}/saved_labels.parquet")
    out = SN.write_by_annotator(saved, str(tmp_path / "by"))
    one = saved.select("annotator_id").first()[0]
    back = spark.read.schema(saved.schema).parquet(out).where(f"annotator_id = '{one}'")
    assert "PartitionFilters: [isnotnull(annotator_id" in back._jdf.queryExecution().executedPlan().toString()
    assert back.count() == saved.where(f"annotator_id = '{one}'").count()


def test_label_records_round_trip(spark, tmp_path):
    merged = spark.createDataFrame(
        [("u1", "12", '"multi\\nline é"'), ("u1", " 12", '{"label":"x","n":[1,2]}'), ("u2", "item-3", "null")],
        "annotator_id string, key string, value_json string",
    )
    out = LJ.write_label_records(merged, str(tmp_path / "json"))
    assert sorted(p for p in os.listdir(out) if not p.startswith((".", "_"))) == ["annotator_id=u1", "annotator_id=u2"]
    back = {(r.annotator_id, r.key): json.loads(r.value_json) for r in LJ.read_label_records(spark, out).collect()}
    assert back == {("u1", "12"): "multi\nline é", ("u1", " 12"): {"label": "x", "n": [1, 2]}, ("u2", "item-3"): None}
    assert LJ.write_label_records(merged.limit(0), str(tmp_path / "none")) is None


LABELS = StructType([StructField(c, StringType()) for c in ("a_label", "topics_features")])


def test_load_annotations_counts_places_in_each_file(spark, tmp_path):
    folder = tmp_path / "labels"
    a = spark.createDataFrame([("True", ""), ("False", "x")], "a_label string, topics_features string")
    a.coalesce(1).write.parquet(str(folder / "user_0000000a"))
    b = spark.createDataFrame([("", "y")], "a_label string, topics_features string")
    b.coalesce(1).write.parquet(str(folder / "user_0000000b"))
    got = sorted(tuple(r) for r in load_annotations(spark, str(folder / "*")).collect())
    assert got == [(0, "user_0000000a", "True", ""), (0, "user_0000000b", "", "y"), (1, "user_0000000a", "False", "x")]
    keyed = spark.createDataFrame(
        [(5, "u", "first"), (5, "u", "second"), (6, "u", "only")], "original_index long, annotator_id string, a_label string"
    )
    keyed.coalesce(1).write.parquet(str(tmp_path / "keyed"))
    got = sorted(tuple(r) for r in load_annotations(spark, str(tmp_path / "keyed")).collect())
    assert got == [(5, "u", "first"), (6, "u", "only")]


@pytest.mark.parametrize("split_bytes", [1, 64 << 20])
def test_feather_rows_keep_their_places(spark, tmp_path, split_bytes):
    """Two annotators, files of several batches, some without positions or a later task's column."""
    for name in "ab":
        table = pa.table({"a_label": [f"{name}{i}" for i in range(500)], "note": ["-"] * 500})
        write_ipc(tmp_path / f"old_user_0000000{name}.feather", table, batch_rows=70)
    keyed = pa.table({"topics_features": ["x", None, "y"], "original_index": pa.array([7, 3, 7], pa.int32())})
    write_ipc(tmp_path / "user_0000000a.feather", keyed, batch_rows=1)
    rows = FE.read_feather(spark, str(tmp_path), split_bytes, schema=LABELS, with_positions=True)
    assert rows.rdd.getNumPartitions() > 3 if split_bytes == 1 else rows.rdd.getNumPartitions() == 1
    old = rows.where("a_label is not null").collect()
    assert sorted((r._file[-9:-8], r._row, r.a_label) for r in old) == sorted((n, i, f"{n}{i}") for n in "ab" for i in range(500))
    labels = resume_label_files(spark, str(tmp_path), LABELS)
    assert labels.columns == ["annotator_id", "keyed", "original_index", "a_label", "topics_features"]
    assert labels.where("not keyed").groupBy("annotator_id").agg({"original_index": "max", "*": "count"}).count() == 2
    assert sorted(map(tuple, labels.where("keyed").collect())) == [("user_0000000a", True, 3, None, None), ("user_0000000a", True, 7, None, "x")]
    table = load_annotations(spark, str(tmp_path), file_format="feather", columns=LABELS)
    assert table.count() == 1000
    assert table.where("original_index = 7 and annotator_id = 'user_0000000a'").first().topics_features == "x"


def test_read_json_dispatch(spark, tmp_path):
    with pytest.raises(ValueError):
        TF.read_json(spark, str(tmp_path), orient="split")
    with pytest.raises(ValueError):
        TF.read_json(spark, str(tmp_path), orient="records")


def test_csv_tells_empty_from_missing(spark, tmp_path):
    from labelspark.sources import text_formats

    df = spark.createDataFrame([(1, "", None), (2, None, ""), (3, 'a "q", \n b', " x ")], "id int, a string, b string")
    path = text_formats.write_csv(df, str(tmp_path / "csv"))
    assert text_formats.read_csv(spark, path, df.schema).orderBy("id").collect() == df.collect()


def test_large_annotators_are_written_by_several_tasks(spark, tmp_path):
    busy = spark.range(200_000).select(F.lit("user_busy").alias("annotator_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows = busy.unionByName(spark.range(2000).select(F.concat(F.lit("user_"), F.col("id") % 20).alias("annotator_id"), F.lit("short").alias("text")))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1m")
    try:
        SN.write_by_annotator(rows.repartition(8), str(tmp_path / "parquet"))
        FE.write_feather(SN.divided(rows.repartition(8), ["annotator_id"]), str(tmp_path / "feather"), partition_column="annotator_id")
    finally:
        spark.conf.set(setting, before)
    for kind in ("parquet", "feather"):
        folders = [p for p in (tmp_path / kind).iterdir() if p.is_dir()]
        files = {p.name: len([f for f in p.iterdir() if f.suffix == f".{kind}"]) for p in folders}
        assert len(files) == 21
        assert files.pop("annotator_id=user_busy") > 3
        assert sum(n == 1 for n in files.values()) >= 10 and max(files.values()) <= 4
