"""Session helpers: the shared folder for checkpoints and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    The folder is the one the session names in ``spark.checkpoint.dir``. A
    local session that names none gets a fresh local folder; on a cluster that
    would be invisible to the executors, so it is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="kasztel-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers.

    Arrow-batched steps run library functions on the executors, so the package
    is zipped once per session and added with ``addPyFile``. Nothing is done
    when no session is active.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    sc.addPyFile(_package_zip(spark))
    _shipped.add(key)


def _package_zip(spark: SparkSession) -> str:
    """Zip the package's sources into the shared folder when it is a
    filesystem path (else next to the driver, from where Spark serves it)."""
    import io
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, parent))
    base = shared_dir(spark)
    local = base[len("file:"):] if base.startswith("file:") else base
    if not local.startswith("/"):
        local = tempfile.mkdtemp(prefix="kasztel-pkg-")
    folder = os.path.join(local, f"pkg-{uuid.uuid4().hex}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "kasztel.zip")
    with open(path, "wb") as out:
        out.write(buf.getvalue())
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a table that several steps of one job read to the shared folder.

    Each job writes its own, so a later job sees files that arrived since.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
