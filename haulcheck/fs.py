"""Directory operations on any Hadoop-compatible file system (local, HDFS, object stores).

Used on the Spark driver for metadata only: existence checks, listings and the small
files that name a table's versions. No table data passes through these calls.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; atomic on HDFS and local disks, a copy on object stores."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file under a new name; False if the name is taken."""
    fs, p = _fs_and_path(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" in err.java_exception.getClass().getName():
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file's content."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this process created during the current run.

    Callers pass only paths they generated themselves (staging and retired
    versions); never a path that came from an argument or a setting.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
