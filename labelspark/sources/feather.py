"""Feather (Arrow IPC file) reader and writer as a Spark Python data source.

Spark has no built-in Feather format.  This source plans input partitions from
the files' sizes alone: small files share a partition, a large file's record
batches are dealt to several.  Only the tasks open the files, with pyarrow, so
planning costs one listing however many files there are.  Batches are cast to types Spark can hold before they are handed over: nanosecond
times to microseconds, dictionary columns to their values, unsigned integers
to the next wider signed type (uint64 to bigint, failing on overflow) and
half floats to floats.

The writer writes one file per task (optionally one folder per value of a
partition column) under a temporary name and renames it when complete; the
job commit then lists the committed files in ``_SUCCESS``, and readers of a
folder with that manifest read exactly those files, so leftovers of failed
task attempts are never read.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

EXTENSION = ".feather"
MANIFEST = "_SUCCESS"
# Aim for input partitions of about this many bytes, and never for smaller ones than the second.
TARGET_SPLIT_BYTES = 64 << 20
MIN_SPLIT_BYTES = 1 << 10
# Where a row comes from: its file, its zero-based place in the whole file, and the file's columns.
POSITION_SCHEMA = StructType(
    [StructField("_file", StringType()), StructField("_row", LongType()), StructField("_columns", ArrayType(StringType()))]
)
POSITION_NAMES = POSITION_SCHEMA.names


def filesystem(path: str):
    """The file system of a path or URI, and the path inside it."""
    fs, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    return fs, inner


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def list_feather_files(path: str) -> list[str]:
    """The Feather files a path names: itself, or those below a folder.

    Raises FileNotFoundError for a missing path and ValueError for a file
    whose name does not end in .feather.
    """
    fs, inner = filesystem(path)
    info = fs.get_file_info(inner)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"no such file or folder: {path}")
    if info.type == pafs.FileType.File:
        if not inner.endswith(EXTENSION):
            raise ValueError(f"not a {EXTENSION} file: {path}")
        return [path]
    manifest = posixpath.join(inner, MANIFEST)
    if fs.get_file_info(manifest).type == pafs.FileType.File:
        with fs.open_input_stream(manifest) as f:
            text = f.read().decode("utf-8").strip()
        if text:
            names = json.loads(text)["files"]
            return [_join_uri(path, n) for n in names]
    found = fs.get_file_info(pafs.FileSelector(inner, recursive=True))
    files = []
    for fi in found:
        rel = posixpath.relpath(fi.path, inner)
        if fi.type != pafs.FileType.File or not fi.path.endswith(EXTENSION):
            continue
        if any(_hidden(part) for part in rel.split("/")):
            continue
        files.append(_join_uri(path, rel))
    return sorted(files)


def _join_uri(base: str, rel: str) -> str:
    return base.rstrip("/") + "/" + rel


# ---------------------------------------------------------------- type casts


def _spark_friendly(t: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(t):
        return _spark_friendly(t.value_type)
    if pa.types.is_timestamp(t):
        return pa.timestamp("us", tz=t.tz)
    if pa.types.is_uint8(t):
        return pa.int16()
    if pa.types.is_uint16(t):
        return pa.int32()
    if pa.types.is_uint32(t) or pa.types.is_uint64(t):
        return pa.int64()
    if pa.types.is_float16(t):
        return pa.float32()
    if pa.types.is_large_string(t):
        return pa.string()
    if pa.types.is_large_binary(t):
        return pa.binary()
    if pa.types.is_time(t) or pa.types.is_duration(t):
        return pa.int64()
    if pa.types.is_list(t) or pa.types.is_large_list(t) or pa.types.is_fixed_size_list(t):
        return pa.list_(_spark_friendly(t.value_type))
    if pa.types.is_struct(t):
        return pa.struct([pa.field(f.name, _spark_friendly(f.type), f.nullable) for f in t])
    if pa.types.is_map(t):
        return pa.map_(_spark_friendly(t.key_type), _spark_friendly(t.item_type))
    return t


def spark_friendly_schema(schema: pa.Schema) -> pa.Schema:
    return pa.schema([pa.field(f.name, _spark_friendly(f.type), f.nullable) for f in schema])


def spark_schema(schema: pa.Schema) -> StructType:
    """Spark schema of a Feather schema; zone-less times become timestamp_ntz."""
    friendly = spark_friendly_schema(schema)
    return StructType(
        [StructField(f.name, from_arrow_type(f.type, prefer_timestamp_ntz=True), True) for f in friendly]
    )


def _cast_batch(batch: pa.RecordBatch, target: pa.Schema) -> pa.RecordBatch:
    if batch.schema.equals(target):
        return batch
    columns = []
    for field in target:
        place = batch.schema.get_field_index(field.name)
        arr = pa.nulls(batch.num_rows, field.type) if place < 0 else batch.column(place)
        if pa.types.is_dictionary(arr.type):
            arr = arr.dictionary_decode()
        if not arr.type.equals(field.type):
            # Times may lose sub-microsecond digits; integers must not overflow.
            arr = pc.cast(arr, options=pc.CastOptions(field.type, allow_time_truncate=True))
        columns.append(arr)
    return pa.RecordBatch.from_arrays(columns, schema=target)


# -------------------------------------------------------------------- reader


@dataclass
class FeatherSplit(InputPartition):
    """Whole files, or share ``part`` of ``parts`` of one file's record batches."""

    paths: list[str]
    part: int = 0
    parts: int = 1


def _open(path: str):
    fs, inner = filesystem(path)
    return fs.open_input_file(inner)


def plan_splits(paths: list[str], target_bytes: int = TARGET_SPLIT_BYTES) -> list[FeatherSplit]:
    """Input partitions of about ``target_bytes``, planned without opening a file."""
    if not paths:
        return []
    fs, _ = filesystem(paths[0])
    sizes = [info.size or 0 for info in fs.get_file_info([filesystem(path)[1] for path in paths])]
    target, splits, together, filled = max(target_bytes, MIN_SPLIT_BYTES), [], [], 0
    for path, size in zip(paths, sizes):
        if size > target:
            parts = -(-size // target)
            splits += [FeatherSplit([path], part, parts) for part in range(parts)]
            continue
        if filled + size > target:
            splits.append(FeatherSplit(together))
            together, filled = [], 0
        together.append(path)
        filled += size
    return splits + ([FeatherSplit(together)] if together else [])


def _rows_before(path: str, batch: int) -> int:
    """Rows in the record batches before ``batch``, from one column of each."""
    if not batch:
        return 0
    with _open(path) as f:
        schema = ipc.open_file(f).schema
    fixed = [i for i, field in enumerate(schema) if pa.types.is_primitive(field.type)]
    with _open(path) as f:
        reader = ipc.open_file(f, options=ipc.IpcReadOptions(included_fields=fixed[:1] or [0]))
        return sum(reader.get_batch(i).num_rows for i in range(batch))


def read_file_schema(path: str) -> pa.Schema:
    with _open(path) as f:
        try:
            return ipc.open_file(f).schema
        except pa.ArrowInvalid:
            pass
    import pyarrow.feather as feather

    fs, inner = filesystem(path)
    with fs.open_input_file(inner) as f:
        return feather.read_table(f).schema


class FeatherReader(DataSourceReader):
    def __init__(self, paths: list[str], schema: StructType, split_bytes: int = TARGET_SPLIT_BYTES, any_columns: bool = False):
        self.paths = paths
        self.spark_schema = schema
        self.split_bytes = split_bytes
        self.any_columns = any_columns
        self.positions = POSITION_NAMES[0] in schema.names

    def partitions(self):
        return plan_splits(self.paths, self.split_bytes) or [FeatherSplit([])]

    def read(self, partition: FeatherSplit) -> Iterator[pa.RecordBatch]:
        for path in partition.paths:
            yield from self._read_file(path, partition.part, partition.parts)

    def _read_file(self, path: str, part: int, parts: int) -> Iterator[pa.RecordBatch]:
        with _open(path) as f:
            try:
                reader = ipc.open_file(f)
            except pa.ArrowInvalid:
                # Written before Feather files were IPC files: one table, read by the first share.
                if part:
                    return
                import pyarrow.feather as feather

                table = feather.read_table(f)
                schema, row, batches = table.schema, 0, iter(table.to_batches())
            else:
                first, last = (reader.num_record_batches * share // parts for share in (part, part + 1))
                schema, row = reader.schema, _rows_before(path, first) if self.positions and first < last else 0
                batches = (reader.get_batch(i) for i in range(first, last))
            target = self._target(schema)
            for batch in batches:
                yield self._located(_cast_batch(batch, target), path, row, schema.names)
                row += batch.num_rows

    def _located(self, batch: pa.RecordBatch, path: str, row: int, names: list[str]) -> pa.RecordBatch:
        """The batch with the columns of ``POSITION_SCHEMA`` if the schema has them."""
        if not self.positions:
            return batch
        places = [pa.repeat(path, batch.num_rows), pa.array(range(row, row + batch.num_rows), pa.int64())]
        columns = pa.array([names] * batch.num_rows, pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays([*batch.columns, *places, columns], [*batch.schema.names, *POSITION_NAMES])

    def _target(self, file_schema: pa.Schema) -> pa.Schema:
        fields = [f for f in self.spark_schema.fields if f.name not in POSITION_NAMES]
        if self.any_columns:
            return to_arrow_schema(StructType(fields))
        friendly, names = spark_friendly_schema(file_schema), [f.name for f in fields]
        if friendly.names != names:
            raise ValueError(f"file columns {friendly.names} differ from {names}")
        return friendly


# -------------------------------------------------------------------- writer


@dataclass
class FeatherCommit(WriterCommitMessage):
    files: list[str]


class FeatherWriter(DataSourceArrowWriter):
    def __init__(self, path: str, partition_column: str | None, compression: str | None):
        self.path = path
        self.partition_column = partition_column
        self.compression = compression

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FeatherCommit:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.taskAttemptId() if ctx else 0
        fs, root = filesystem(self.path)
        writers: dict[str, tuple] = {}
        options = ipc.IpcWriteOptions(compression=self.compression) if self.compression else None
        try:
            for batch in iterator:
                if batch.num_rows == 0:
                    continue
                for folder, piece in self._split(batch):
                    if folder not in writers:
                        rel = posixpath.join(folder, f"part-{part:05d}-{attempt}{EXTENSION}") if folder else (
                            f"part-{part:05d}-{attempt}{EXTENSION}"
                        )
                        tmp = posixpath.join(root, folder, f".{uuid.uuid4().hex}.tmp") if folder else posixpath.join(
                            root, f".{uuid.uuid4().hex}.tmp"
                        )
                        fs.create_dir(posixpath.dirname(tmp), recursive=True)
                        sink = fs.open_output_stream(tmp)
                        w = ipc.new_file(sink, piece.schema, options=options)
                        writers[folder] = (w, sink, tmp, rel)
                    writers[folder][0].write_batch(piece)
        finally:
            for w, sink, _, _ in writers.values():
                w.close()
                sink.close()
        files = []
        for w, sink, tmp, rel in writers.values():
            fs.move(tmp, posixpath.join(root, rel))
            files.append(rel)
        return FeatherCommit(files)

    def _split(self, batch: pa.RecordBatch):
        if not self.partition_column:
            yield "", batch
            return
        col = batch.column(batch.schema.get_field_index(self.partition_column))
        for value in pc.unique(col).to_pylist():
            mask = pc.is_null(col) if value is None else pc.equal(col, pa.scalar(value, col.type))
            folder = f"{self.partition_column}=" + ("__null__" if value is None else quote(str(value), safe=""))
            yield folder, batch.filter(mask)

    def commit(self, messages) -> None:
        files = sorted(f for m in messages if m is not None for f in m.files)
        fs, root = filesystem(self.path)
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(posixpath.join(root, MANIFEST)) as out:
            out.write(json.dumps({"files": files}).encode("utf-8"))


# ---------------------------------------------------------------- data source


class FeatherDataSource(DataSource):
    """``spark.read.format("feather")`` and ``df.write.format("feather")``.

    Read options: ``path`` (a .feather file or a folder), ``splitBytes``
    (about how many bytes one input partition reads) and ``anyColumns`` (files
    may lack columns of the given schema, which are then null).  Write options:
    ``path`` (a folder that holds no dataset yet), ``partitionColumn`` (one
    folder per value) and ``compression`` (lz4, zstd or none).
    """

    @classmethod
    def name(cls) -> str:
        return "feather"

    def _paths(self) -> list[str]:
        path = self.options.get("path")
        if not path:
            raise ValueError("a path is required")
        return list_feather_files(path)

    def schema(self) -> StructType:
        files = self._paths()
        if not files:
            raise ValueError(f"no {EXTENSION} files under {self.options.get('path')}")
        return spark_schema(read_file_schema(files[0]))

    def reader(self, schema: StructType) -> DataSourceReader:
        split = int(self.options.get("splitBytes", TARGET_SPLIT_BYTES))
        return FeatherReader(self._paths(), schema, split, self.options.get("anyColumns") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> FeatherWriter:
        path = self.options.get("path")
        if not path:
            raise ValueError("a path is required")
        fs, inner = filesystem(path)
        if fs.get_file_info(posixpath.join(inner, MANIFEST)).type == pafs.FileType.File:
            raise FileExistsError(f"a dataset already exists at {path}")
        compression = self.options.get("compression", "lz4")
        return FeatherWriter(path, self.options.get("partitionColumn"), None if compression == "none" else compression)


def register(spark: SparkSession) -> None:
    from labelspark.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FeatherDataSource)


def read_feather(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    schema: StructType | None = None,
    with_positions: bool = False,
) -> DataFrame:
    """Load Feather data, by default with the schema stored in the files.

    ``path`` is one .feather file or a folder of them; a missing path or a
    file with another extension raises before any job runs.  With a ``schema``,
    files may differ in their columns: those a file lacks are null.  Such a read
    can also tell where each row stands (``with_positions`` adds the columns of
    ``POSITION_SCHEMA``), whatever the file's batches and the tasks that read it.
    """
    list_feather_files(path)  # fail fast on bad paths
    register(spark)
    reader = spark.read.format("feather")
    if split_bytes:
        reader = reader.option("splitBytes", str(split_bytes))
    if with_positions and schema is None:
        raise ValueError("rows are placed only in reads with a schema")
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, *(POSITION_SCHEMA.fields if with_positions else [])])).option("anyColumns", "true")
    return reader.load(path)


def write_feather(df: DataFrame, path: str, partition_column: str | None = None) -> str | None:
    """Write ``df`` as Feather files under ``path``; an empty table writes nothing."""
    if df.isEmpty():
        return None
    register(df.sparkSession)
    writer = df.write.format("feather").mode("append")
    if partition_column:
        writer = writer.option("partitionColumn", partition_column)
    writer.save(path)
    return path
