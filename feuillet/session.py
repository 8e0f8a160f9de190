"""Spark session settings and the shared workspace folder.

The jobs write workbooks, layer tables and checkpoints under one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``
(or ``spark.feuillet.workspace`` when set explicitly); only when neither is
set, as in local tests, is a private folder created and registered.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.feuillet.workspace"

# Settings every job relies on: UTC clock, adaptive execution with skew
# splitting, and Arrow batches for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "feuillet", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, registering a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    private = tempfile.mkdtemp(prefix="feuillet-checkpoints-")
    sc.setCheckpointDir(private)
    return sc.getCheckpointDir() or private


def _local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path, with one leading slash."""
    return "/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri


def workspace(spark: SparkSession) -> str:
    """Shared folder holding generated sheets and the layer tables."""
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = _local_path(checkpoint_dir(spark)).rstrip("/")
    # The checkpoint folder of a context gets a random sub-folder; its parent is
    # the shared folder the cluster names.
    parent = os.path.dirname(root)
    return os.path.join(parent, "feuillet-workspace")


def has_scheme(path: str) -> bool:
    """Whether a path is a URI such as hdfs://..., s3a://... or file:/..."""
    head = path.split("/", 1)[0]
    return head.endswith(":") and len(head) > 2


def mounted_folder(root: str) -> str:
    """The path under which executors can open a shared folder, or an error for one they can't."""
    path = _local_path(root)
    if has_scheme(path):
        raise ValueError(f"sheet files need a mounted folder, not {root}; set {WORKSPACE_CONF} to one")
    return path


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through the Hadoop file system API (any shared store)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    A deployment may already ship it with ``--py-files``; otherwise the package
    is zipped in memory, written to the shared workspace and added to the
    context, which distributes it to the executors.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_feuillet_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    archive = f"{workspace(spark)}/pyfiles/feuillet-{os.getpid()}-{id(sc)}.zip"
    write_bytes(spark, archive, buf.getvalue())
    sc.addPyFile(archive)
    sc._feuillet_shipped = True
