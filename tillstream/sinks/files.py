"""Small file operations through Hadoop's FileSystem, so they work on local disks and
cluster stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def glob_parents(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders holding the files that match ``pattern``, in one listing."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [s.getPath().getParent().getName() for s in found]
