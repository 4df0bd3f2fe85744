"""Alarms for branches that have sent no sales lines for some time.

The clock is the landing time of the lines read so far, never the wall clock. The
last report of each branch is a small table, one row per branch. Each batch of
the stream brings it forward and raises an alarm as soon as the clock shows that
a branch has been silent for too long, not only when it reports again.

Reports and alarms of a batch are written in one step under the batch's number. A
batch that is sent again after a stop starts from the table before it, so no
alarm is lost or raised twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources.files import child_dirs, is_complete
from salesmart.streaming.ingest import sales_stream

_STATE = "branch_id bigint, last_report timestamp, clock timestamp, silent_since array<timestamp>"


class BranchAlarms:
    """Alarms for the clean ``branches`` in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, branches: DataFrame, days: int = 14):
        self._spark, self._root, self._days = spark, root.rstrip("/"), days
        self._branches = branches.where(F.col("branch_id").isNotNull())

    def _batches(self) -> dict[int, str]:
        """The complete tables by batch number."""
        found = {}
        for name in child_dirs(self._spark, self._root):
            if name.startswith("batch-") and is_complete(self._spark, f"{self._root}/{name}"):
                found.setdefault(int(name.split("-")[1]), f"{self._root}/{name}")
        return found

    def take_in(self, lines: DataFrame, batch: int) -> None:
        """Bring the reports forward by a batch of sales lines, in the order of landing."""
        done = self._batches()
        if batch in done:
            return
        reports = lines.select(F.col("sucursal_venta").alias("branch_id"), F.col("lote").alias("report")).distinct()
        path = f"{self._root}/reports-{uuid.uuid4().hex}"
        reports.write.parquet(path)
        reports = self._spark.read.parquet(path)
        # All branches count as reporting when the first line lands.
        before = (self._spark.read.schema(_STATE).parquet(done[max(done)]) if done else
                  self._branches.select("branch_id").crossJoin(reports.agg(F.min("report").alias("last_report")))
                  .withColumn("clock", F.col("last_report")))
        clock = F.greatest("clock", "latest").alias("clock")
        before = before.crossJoin(reports.agg(F.max("report").alias("latest"))).select("branch_id", "last_report", F.col("clock").alias("seen"), clock)
        new = before.join(reports, "branch_id").where("report > last_report").groupBy("branch_id").agg(F.collect_list("report").alias("new"))
        known = before.join(new, "branch_id", "left")
        times = F.concat(F.array("last_report"), F.array_sort(F.coalesce("new", F.array())))
        known = known.select("branch_id", "seen", "clock", times.alias("times"))
        allowed = F.make_dt_interval(F.lit(self._days))

        def too_long(report, k):
            following = F.coalesce(F.try_element_at("times", k + 2), F.col("clock"))
            # The branch's last report may have raised its alarm in an earlier batch.
            return (following > report + allowed) & ((k > 0) | (F.col("seen") <= report + allowed))

        state = known.select("branch_id", F.element_at("times", -1).alias("last_report"), "clock",
                             F.filter("times", too_long).alias("silent_since"))
        state.coalesce(1).write.parquet(f"{self._root}/batch-{batch:09d}-{uuid.uuid4().hex[:8]}")

    def alarms(self) -> DataFrame:
        """Every alarm raised so far: the branch, its last report before the gap, and when the time was up."""
        paths = list(self._batches().values())
        state = self._spark.read.schema(_STATE).parquet(*paths) if paths else self._spark.createDataFrame([], _STATE)
        raised = state.select("branch_id", F.explode("silent_since").alias("silent_since"))
        return raised.join(self._branches, "branch_id").select(
            "branch_id", "silent_since", (F.col("silent_since") + F.make_dt_interval(F.lit(self._days))).alias("alarm_at"), "branch", "manager")


def start_alarm_stream(spark: SparkSession, landing: str, alarms: BranchAlarms, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int = 8) -> StreamingQuery:
    """Watch the landed files, and go on with new ones unless ``available_now``."""
    writer = (sales_stream(spark, landing, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(alarms.take_in))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
