"""Small Hadoop file-system helpers used for atomic, write-once commits.

Spark writes a folder of part files; making that folder visible under its
final name with one rename is what lets a job commit all-or-nothing on any
Hadoop-compatible store, and lets a rerun detect work already done.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename src to dst; False if dst already exists or the rename failed."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    if fs.exists(hdst):
        return False
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under path; empty if path is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker) in one call."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; False if the path exists, so one of several writers succeeds.

    The text is written beside the path and renamed, so that a writer that stops halfway leaves no file there.
    """
    jvm, (fs, target) = spark.sparkContext._jvm, _fs_and_path(spark, path)
    aside = f"{path.rsplit('/', 1)[0]}/_pending-{uuid.uuid4().hex}"
    write_text(spark, aside, text)
    source = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(aside))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(source, fs.makeQualified(target), options)
    except Py4JJavaError as error:
        fs.delete(source, False)
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
