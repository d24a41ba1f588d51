"""A keyed table kept as a base and the rows that changed since.

Saving a change writes only the new state of the rows it touches, as a folder
``changes=<version>``. Reading takes the newest state of every row: the latest
change, or else the base. Once several changes hold a good share of the base's
rows, the merged table is written as the next ``base=<version>``, so the cost of
that is spread over the saves before it. A single change, however large, is read
as it stands and not written again. The folders' names are the table's manifest:
each appears under its name only when it is complete, and none is ever altered,
so every earlier version stays readable.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labelspark.operators.common import replicate_small
from labelspark.sources.snapshots import folder_names, publish

_ENTRY = re.compile(r"^(base|changes)=(\d+)$")
_VERSION = "_version"


class ChangeTable:
    """Rows of ``schema``, one per ``key``, in the folder ``root``.

    ``partition_by`` names the columns that the base is divided by, so that a
    change reads only the parts it touches. A new base is written when two or
    more changes reach ``compact_at`` of the base's rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str], partition_by: Sequence[str] = (), compact_at: float = 0.25):
        self.spark, self.root, self.schema, self.key = spark, root, schema, list(key)
        self.partition_by, self.compact_at = list(partition_by), compact_at

    def _path(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}={version:012d}"

    def _entries(self, kind: str) -> list[int]:
        found = (_ENTRY.match(name) for name in folder_names(self.spark, self.root))
        return sorted(int(m.group(2)) for m in found if m and m.group(1) == kind)

    def versions(self) -> list[int]:
        """All versions that can be read, the first base included."""
        return sorted({*self._entries("base"), *self._entries("changes")})

    def _parts(self, version: int | None) -> tuple[int, list[int]]:
        inside = lambda v: version is None or v <= version
        base = max(v for v in self._entries("base") if inside(v))
        return base, [v for v in self._entries("changes") if v > base and inside(v)]

    def start(self, table: DataFrame, version: int = 0) -> None:
        """Write the first base, unless there is one."""
        if not self._entries("base"):
            publish(table.select(*self.schema.names), self._path("base", version), self.partition_by)

    def read(self, version: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table as of ``version`` (default: the newest), or only its rows with the given keys."""
        base, changes = self._parts(version)
        table = self.spark.read.schema(self.schema).parquet(self._path("base", base)).select(*self.schema.names)
        wanted = None if keys is None else replicate_small(keys.select(*self.key).distinct())
        if wanted is not None:
            table = table.join(wanted, self.key, "left_semi")
        if not changes:
            return table
        stored = StructType([*self.schema.fields, StructField(_VERSION, LongType())])
        changed = self.spark.read.schema(stored).parquet(*[self._path("changes", v) for v in changes])
        if wanted is not None:
            changed = changed.join(wanted, self.key, "left_semi")
        if len(changes) == 1:
            latest = changed.select(*self.schema.names)
        else:
            latest = changed.groupBy(*self.key).agg(F.max_by(F.struct(*self.schema.names), _VERSION).alias("_row")).select("_row.*")
        return table.join(replicate_small(latest.select(*self.key)), self.key, "left_anti").unionByName(latest)

    def changes(self, version: int) -> DataFrame:
        """The rows that ``version`` changed, in their new state."""
        return self.spark.read.schema(self.schema).parquet(self._path("changes", version))

    def save(self, changed: DataFrame, version: int) -> bool:
        """Save the new state of the rows in ``changed``; False if ``version`` was saved before."""
        if version in self._entries("changes"):
            return False
        publish(changed.select(*self.schema.names).withColumn(_VERSION, F.lit(version).cast("long")), self._path("changes", version))
        base, changes = self._parts(version)
        if len(changes) == 1:
            return True
        rows = self.spark.read.parquet(*[self._path("changes", v) for v in changes]).count()
        if rows > self.compact_at * self.spark.read.schema(self.schema).parquet(self._path("base", base)).count():
            publish(self.read(version), self._path("base", version), self.partition_by)
        return True
