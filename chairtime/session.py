"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "chairtime",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job in this library assumes.

    UTC session time, AQE with partition coalescing and skew-join splitting, Arrow
    transfer for pandas UDFs and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a fresh folder is created and registered, which is only
    acceptable for a single-machine session; on a cluster the setting must be
    given so that every executor sees the same storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="chairtime-")
    sc.setCheckpointDir(folder)
    return folder


def attempt_name() -> str:
    """A fresh ``attempt=<id>`` folder name; results are written append-only into
    new attempt folders and one committed attempt is chosen on read."""
    return f"attempt={uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex[:12])
    return path


def matching(spark: SparkSession, pattern: str) -> dict[str, tuple[int, int]]:
    """Paths that match ``pattern`` (with ``*``) on whatever file system the session uses
    for it, each with its length and modification time."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return {str(f.getPath().toString()): (f.getLen(), f.getModificationTime()) for f in found}


def exists(spark: SparkSession, pattern: str) -> bool:
    return bool(matching(spark, pattern))


def committed(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """The ``attempt=<id>`` folders under ``path`` that were written to the end, in order."""
    return sorted(p.removesuffix(f"/{marker}") for p in matching(spark, f"{path}/attempt=*/{marker}"))
