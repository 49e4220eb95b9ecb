"""Session helpers: shared storage locations and a local session for tools."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage where jobs may write tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    session's warehouse directory is used instead. Both are visible to every
    executor, unlike a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() adds a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for command-line use and tests (UI off)."""
    cores = cores or int(os.environ.get("STOCKROOM_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stockroom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_shipped: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in the executors' Python workers.

    Needed before code of the package runs on executors (Python data
    sources, pandas functions). The package's modules are zipped in memory,
    written to the shared root and added with ``addPyFile``, once per
    application.
    """
    import io
    import zipfile

    key = (spark.sparkContext.applicationId, package.__name__)
    if key in _shipped:
        return
    root = os.path.dirname(package.__file__)
    parent = os.path.dirname(root)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for dirpath, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    archive.write(full, os.path.relpath(full, parent))
    target = f"{shared_root(spark)}/_pyfiles/{package.__name__}-{uuid.uuid4().hex[:12]}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _shipped.add(key)
