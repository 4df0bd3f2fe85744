"""File-system helpers on Hadoop's FileSystem API, so paths on any cluster
storage (HDFS, object stores, local) work the same way."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def input_signature(spark: SparkSession, paths: list[str], tag: str = "") -> str:
    """Hash of every file under ``paths`` (path, size, modification time) and ``tag``.

    Spark lists the files and combines their hashes; the contents aren't read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    found = files.agg(F.count("h"), F.bit_xor("h")).first()
    return hashlib.sha1(repr((tag, tuple(found))).encode()).hexdigest()[:16]
