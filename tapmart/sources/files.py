"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified path that includes the scheme and is independent of the working directory."""
    return hadoop_path(spark, location)[1].toString()


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)
