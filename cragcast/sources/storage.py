"""File-system helpers over Hadoop's FileSystem API.

Spark already reads and writes data; these helpers only cover the few metadata
operations a publish needs (existence checks, listing, small pointer files and
atomic renames) on whatever file system a path names: local, HDFS or an object
store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cragcast.session import checkpoint_root


def save(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new place in ``folder`` of the shared checkpoint folder and read it back.

    Later steps then read files that survive the loss of an executor instead of
    repeating the work.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly under ``folder``; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file at ``path`` with ``text`` in one rename.

    The text goes to a fresh sibling file first, so readers never see a part of
    it.  An existing file is never touched: that is an error.
    """
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        raise FileExistsError(path)
