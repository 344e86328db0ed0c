"""Spark session settings the jobs are designed for."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts (strict typing fails bad input),
# UTC session clock, adaptive execution for runtime re-planning of joins,
# partition sizes and skewed shuffle partitions.
DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (deduplication, windows, join buffers) kept in RocksDB,
    # off the JVM heap, so large state does not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app: str = "larder", **conf: str) -> SparkSession:
    """Get or create a session with ``DEFAULTS`` plus ``conf`` (dots as ``__``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state.

    ``spark.checkpoint.dir`` when the session names one (the folder the
    cluster provides for checkpoints), else the session's SQL warehouse
    folder, which is shared storage on a cluster as well.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable, shared folder; return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the session's shared folder."""
    return os.path.join(shared_dir(spark), "larder", name)


def ship_package(spark: SparkSession) -> None:
    """Make ``larder`` importable in Python worker tasks (pandas UDFs, mapInPandas).

    On a cluster the package is normally installed on every node; when it is
    not importable from the worker's path, a zip of it is added to the
    session once with ``addPyFile``.
    """
    if spark.conf.get("larder.package.shipped", "false") == "true":
        return
    import hashlib
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    files = []
    for base, _, names in os.walk(root):
        for n in sorted(names):
            if n.endswith(".py") or n.endswith(".sql"):
                files.append(os.path.join(base, n))
    digest = hashlib.sha1()
    for f in sorted(files):
        with open(f, "rb") as fh:
            digest.update(f.encode() + fh.read())
    target_dir = shared_dir(spark)
    if target_dir.startswith("file:"):
        target_dir = target_dir[len("file:"):]
    if "://" in target_dir:
        spark.conf.set("larder.package.shipped", "true")
        return
    target_dir = os.path.join(target_dir, "larder", "pyfiles")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"larder-{digest.hexdigest()[:12]}.zip")
    if not os.path.exists(target):
        parent = os.path.dirname(root)
        with zipfile.ZipFile(target + ".part", "w") as zf:
            for f in files:
                zf.write(f, os.path.relpath(f, parent))
        os.replace(target + ".part", target)
    spark.sparkContext.addPyFile(target)
    spark.conf.set("larder.package.shipped", "true")
