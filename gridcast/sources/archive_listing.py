"""An archive folder listed as a table of files, in the ``archive_files`` layout.

The listing uses the Hadoop FileSystem API (the metadata Spark's own file
index collects on the driver before any scan), so no file is opened, the
same code lists local disks, HDFS or object stores, and empty files -- which
Spark's file scans skip, but which mark failed downloads -- are kept. Paths
are made relative to the archive folder (``nc/202001.nc``), the form the
catalog jobs parse; hidden files (``.`` or ``_`` prefixes) are left out.
"""

from __future__ import annotations

import datetime as dt
import fnmatch

from pyspark.sql import DataFrame, SparkSession

from gridcast.schemas import ARCHIVE_FILES
from gridcast.session import configure
from gridcast.sources.files import _fs


def list_archive(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every file under ``folder`` whose name matches ``pattern``: path, size_bytes, modified_at."""
    configure(spark)
    fs, root = _fs(spark, folder)
    prefix = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    rows = []
    files = fs.listFiles(root, True)
    while files.hasNext():
        st = files.next()
        path = st.getPath().toUri().getPath()
        rel = path[len(prefix):] if path.startswith(prefix) else path
        if any(part.startswith((".", "_")) for part in rel.split("/")) or not fnmatch.fnmatchcase(st.getPath().getName(), pattern):
            continue
        modified = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc)
        rows.append((rel, int(st.getLen()), modified))
    return spark.createDataFrame(rows, ARCHIVE_FILES)
