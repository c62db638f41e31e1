"""Session settings and working folders shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every time in this library is UTC: window boundaries are epoch-aligned and the
# 'HH:mm' labels and text timestamps are rendered in the session time zone.
UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # JSON objects that repeat a key are read, not refused.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC (and keep adaptive execution on) before a job plans."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting (tests, a laptop) gets a fresh
    temporary folder, which is then registered as the session's checkpoint
    folder so that ``DataFrame.checkpoint`` uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="sensorlake-")
    spark.sparkContext.setCheckpointDir(root)
    # setCheckpointDir creates a uuid child; keep jobs' folders beside it.
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (grouped pandas functions, pandas UDFs)
    pickle functions by module reference.  Unless the package is installed on
    every node, the executors need a copy: it is zipped once per Spark
    application into the shared work root and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import importlib.util
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    if importlib.util.find_spec("sensorlake") is None:
        return
    root = work_root(spark)
    if "://" in root and not root.startswith("file:"):
        # The archive is a driver-side artifact: Spark serves it to executors.
        target = tempfile.mkdtemp(prefix="sensorlake-pyfiles-")
    else:
        target = fresh_dir(spark, "pyfiles").removeprefix("file:")
        os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "sensorlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
