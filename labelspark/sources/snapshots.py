"""Versioned label snapshots on plain files.

Each save writes a complete new version folder ``v=<number>``: the table is
written to a staging folder, and only after Spark's file committer has
written ``_SUCCESS`` there is the folder renamed to its version name, so a
reader takes the newest version that has it and never sees a partial write.
Older versions are left untouched: the one before the newest is the backup.
One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root``; none if it doesn't exist."""
    fs, p, _ = _fs(spark, root)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def file_stamps(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of a file, or of each file directly in a folder, by name."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return {}
    files = [st for st in fs.listStatus(p) if st.isFile() and not st.getPath().getName().startswith(("_", "."))]
    return {st.getPath().getName(): f"{st.getLen()} {st.getModificationTime()}" for st in files}


def list_versions(spark: SparkSession, root: str, finished_only: bool = True) -> list[int]:
    """Version numbers under ``root``, ascending; by default only finished ones."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if not (st.isDirectory() and m):
            continue
        if finished_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def divided(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` dealt to tasks for writing a folder per value of ``columns``.

    Rows of one value meet in one task, so a small value gets a single file.
    Spark measures the shuffled data and splits what is much larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a large value is
    written by several tasks.
    """
    return df.hint("rebalance", *columns) if columns else df


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (), allow_empty: bool = True) -> bool:
    """Write ``df`` as the complete folder ``path``; False if nothing was published.

    The table is computed once: it is written to a staging folder beside
    ``path``, which is renamed only when it is finished. A folder that exists is
    left as it is, and so is everything if ``df`` turns out empty and
    ``allow_empty`` is false.
    """
    spark = df.sparkSession
    fs, _, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    staging = f"{path.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex}"
    writer = divided(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    empty = not allow_empty and spark.read.schema(df.schema).parquet(staging).isEmpty()
    if empty or fs.exists(Path(path)):
        fs.delete(Path(staging), True)  # made by this call, never published
        return False
    if not fs.rename(Path(staging), Path(path)):
        raise OSError(f"could not publish {staging} as {path}")
    return True


def save_snapshot(
    df: DataFrame,
    root: str,
    version: int | None = None,
    partition_by: Sequence[str] = ("annotator_id",),
    allow_empty: bool = False,
) -> str | None:
    """Write ``df`` as a new complete version; returns its path.

    An empty table is not saved unless ``allow_empty``, and the current version
    stays newest.  ``version`` names the version explicitly, as a stream does
    with its batch id; a version that exists, as when a batch is replayed, is
    kept as it is.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    if version is None:
        existing = list_versions(spark, root, finished_only=False)
        version = (existing[-1] + 1) if existing else 1
    path = version_path(root, version)
    saved = publish(df, path, partition_by, allow_empty)
    return path if saved or version in list_versions(spark, root) else None


def read_version(spark: SparkSession, root: str, version: int, schema=None, columns: Sequence[str] | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(version_path(root, version))
    return df.select(*columns) if columns else df


def latest_snapshot(
    spark: SparkSession, root: str, schema=None, columns: Sequence[str] | None = None, before: int | None = None
) -> DataFrame | None:
    """The newest finished version (older than ``before`` if given), or None."""
    versions = [v for v in list_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return read_version(spark, root, versions[-1], schema, columns)


def write_by_annotator(df: DataFrame, path: str, column: str = "annotator_id") -> str:
    """Write rows into one folder per value of ``column``; reads filtered on it
    touch only that folder."""
    divided(df, [column]).write.mode("errorifexists").partitionBy(column).parquet(path)
    return path
