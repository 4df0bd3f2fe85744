"""Intermediate tables of one job, in the cluster's shared checkpoint folder.

A written table cuts the lineage, so work after a lost executor restarts from
it. Each job has a folder of its own, removed when the Python process ends or,
with ``temporary_tables``, earlier.
"""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import scratch_path

_JOBS: list[Scratch] = []


class Scratch:
    """A fresh folder for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = scratch_path(spark, purpose)
        _JOBS.append(self)
        atexit.register(self._remove)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table and read it back."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this job that nothing reads any more."""
        for name in names:
            self._delete(f"{self._folder}/{name}")

    def _remove(self) -> None:
        context = self._spark.sparkContext
        if context._jsc is not None and not context._jsc.sc().isStopped():
            self._delete(self._folder)

    def _delete(self, folder: str) -> None:
        context = self._spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables of all jobs that start inside, at the end of the block."""
    before = len(_JOBS)
    try:
        yield
    finally:
        while len(_JOBS) > before:
            _JOBS.pop()._remove()
