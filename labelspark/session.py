"""Spark session settings and the shared work folder that jobs write into.

Jobs that persist tables (snapshots, exports, quarantine, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; only a local-mode session
without it gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[8]",
    shuffle_partitions: int = 8,
    app_name: str = "labelspark",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    Adaptive execution stays on so that skewed join partitions are split and
    small shuffle outputs are coalesced at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, taken from the session.

    Falls back to a private temporary folder only in local mode, and records
    it in the session so that every later job (and ``checkpoint()``) uses it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder on a cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelspark-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    if root.startswith("file:"):
        root = urlparse(root).path
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, below the shared work folder."""
    return os.path.join(work_root(spark), name, uuid.uuid4().hex)


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers (once per Spark context).

    Functions that run on executors (the Feather source, functions over Arrow
    batches) are pickled by reference to their module, so the workers must be
    able to import it. The package is zipped on the driver and handed to
    ``addPyFile``, the same as shipping it with ``--py-files``: Spark sends
    the archive to the executors, wherever the work folder is.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    name = os.path.basename(package_dir)
    sc = spark.sparkContext
    shipped = sc.__dict__.setdefault("_labelspark_shipped", set())
    if package_dir in shipped:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), f"{name}.zip")
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [x for x in dirs if x != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    shipped.add(package_dir)
