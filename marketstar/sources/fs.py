"""Small file-system operations through the cluster's Hadoop file system.

Paths may be local, HDFS, S3, GCS or anything else Spark itself can read and
write, because the operations go through the same Hadoop ``FileSystem`` the
session is configured with.  They run on the Spark driver only.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False if it already exists.

    The text is written under a temporary name and then renamed, so a reader
    never sees part of it, and a stop in between leaves no ``path``.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    temporary = hadoop.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(temporary, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(temporary), fs.makeQualified(p), no_overwrite)
    except Py4JJavaError as error:
        fs.delete(temporary, False)
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False  # another writer was first
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        status = fs.getFileStatus(p)
        size = int(status.getLen())
        jvm = spark.sparkContext._jvm
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, max(size, 1), False)
        return bytes(buf.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def move(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively; callers pass only paths they created."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def files_under(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly inside ``path`` ending in ``suffix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p)
                  if s.isFile() and str(s.getPath().getName()).endswith(suffix))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
