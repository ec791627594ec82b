"""Session helpers: time zone, shared work folders and executor imports."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Times are stored without a zone and mean UTC, so the session zone must
    be UTC for parsing, formatting and calendar arithmetic to agree.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach.
    In local mode, when nothing is set, a fresh temporary folder is created
    and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "intermediate tables and outputs"
        )
    root = tempfile.mkdtemp(prefix="gridcast-checkpoint-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the shared root."""
    path = os.path.join(checkpoint_root(spark), "gridcast-runs", f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=False)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Readers and writers that run Python on executors (PWW files, NetCDF)
    need the package there; it is zipped once per application and added
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="gridcast-pkg-")
    archive = os.path.join(folder, "gridcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(app)
