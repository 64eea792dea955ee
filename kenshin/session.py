"""Session settings and the shared working folder.

Jobs that write files (documents, archives, snapshots, streaming state) put
them under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is absent (a laptop or a test run) is a fresh local folder taken.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shift_JIS feeds are decoded by the JVM in some paths.
    "spark.sql.legacy.javaCharsets": "true",
    # The JVM does not compile methods above 8000 bytes of bytecode, so rendering a document takes several smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Python tasks get archives, files and documents a few MB at a time, however large each row is.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def build_session(master: str = "local[*]", app: str = "kenshin", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_conf(spark)
    return spark


def ensure_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need on an existing session, and
    make this package importable by the session's Python workers."""
    for k, v in DEFAULT_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static or locked settings keep their value
            pass
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per Spark context.

    Python tasks (file writers, archive readers) run package code on the
    executors; this is the in-process equivalent of ``--py-files``.  Skipped
    when the package is already importable there by installation.
    """
    sc = spark.sparkContext
    if getattr(sc, "_kenshin_shipped", False):
        return
    pkg = Path(__file__).resolve().parent
    out = Path(tempfile.mkdtemp(prefix="kenshin-pkg-")) / "kenshin.zip"
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, str(f.relative_to(pkg.parent)))
        for f in sorted(pkg.rglob("*.sql")):
            zf.write(f, str(f.relative_to(pkg.parent)))
    sc.addPyFile(str(out))
    sc._kenshin_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set -- a laptop or a test run -- is a fresh local folder
    taken and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="kenshin-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths work with plain file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def makedirs(path: str) -> None:
    os.makedirs(local_path(path), exist_ok=True)
