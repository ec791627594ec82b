"""Publishing whole files: one output file per partition, renamed into place when complete.

Spark writes a partitioned table with one part file per partition value
into a staging folder of the run; each finished part file is then renamed to
its final name. Renames go through the Hadoop FileSystem API, so the same
code works on local disks, HDFS and object-store connectors. A stop before
the rename leaves no file under the final name; a rerun can skip the files
that already exist.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and everything under it; callers pass only folders they wrote in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Names of the plain files directly in ``folder`` ending in ``suffix``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix) and not name.startswith((".", "_")):
            out.append(name)
    return sorted(out)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``, sorted; none if it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def staging_folder(out_dir: str) -> str:
    """A new staging folder for one run, under ``out_dir/_incoming``."""
    return os.path.join(out_dir, "_incoming", uuid.uuid4().hex)


def write_one_file_per_value(
    df: DataFrame,
    key: str,
    order: list[str],
    staging: str,
    fmt: str = "csv",
    options: dict | None = None,
    drop: list[str] | None = None,
) -> None:
    """Write ``df`` partitioned by ``key`` with exactly one part file per key value.

    All rows of one key value go to one task (hash partitioning on the key)
    and are sorted there, so the single part file holds them in ``order``.
    ``drop`` names sort-only columns that are not written.
    """
    writer = (
        df.repartition(key).sortWithinPartitions(key, *order).drop(*(drop or []))
        .write.mode("overwrite").partitionBy(key).format(fmt)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(staging)


def publish(spark: SparkSession, staging: str, key: str, value: str, final_path: str, ext: str) -> bool:
    """Rename the part file of ``key=value`` in ``staging`` to ``final_path``; False if there is none."""
    fs, folder = _fs(spark, os.path.join(staging, f"{key}={value}"))
    if not fs.exists(folder):
        return False
    parts = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")
             and st.getPath().getName().endswith(ext)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file for {key}={value} in {staging}, found {len(parts)}")
    target = _path(spark, final_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not publish {final_path}")
    return True
