"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins with runtime
# sizes and splits skewed partitions (one customer can hold a large share of
# all sales); ANSI mode makes bad casts fail loudly, which is why parsing
# always goes through try_* functions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "salesmart",
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory). Raises when neither is set, because a
    machine-local fallback would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared path")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_SPLIT = "spark.sql.files.maxPartitionBytes"
#: Parquet bytes for one task: about a million sales, which it sorts and groups in memory.
SPLIT_BYTES = 32 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Let no task of the writes in this block read more than ``SPLIT_BYTES`` of a file.

    The extracts compress so well that a task over Spark's default of 128 MB
    holds several million sales, and spills them at every sort and grouping.
    """
    before = spark.conf.get(_SPLIT)
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) > SPLIT_BYTES:
        spark.conf.set(_SPLIT, str(SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT, before)


# The scratch folders that this process named, the only ones it may remove.
_OWN_SCRATCH: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/salesmart-{purpose}-{uuid.uuid4().hex}"
    _OWN_SCRATCH.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``scratch_path`` named in this process."""
    if path not in _OWN_SCRATCH:
        raise ValueError(f"not a scratch folder of this process: {path}")
    _OWN_SCRATCH.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
