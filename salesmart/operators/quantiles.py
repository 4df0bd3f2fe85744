"""Exact and approximate quantiles that stay distributed at any size.

Spark's exact ``percentile`` merges every distinct value in one task, which
does not survive a fact of billions of rows. ``exact_quantiles`` instead:

1. takes ``percentile_approx`` at p - d and p + d (d a few times the sketch's
   rank error), which brackets the exact p-quantile's rank;
2. counts, in one pass, the rows below the bracket and the rows of each
   distinct value inside it, and finds the smallest value above it (a
   grouped aggregate, so a value repeated in many rows is combined map-side);
3. numbers the distinct bracket values by running counts. The values are
   spread over ``buckets`` equal-width sub-ranges of the bracket, with a
   window per sub-range plus the small table of sub-range offsets, so no task
   holds the whole bracket;
4. picks the values at positions floor and ceil of p * (n - 1) (0-based) and
   interpolates linearly between them.

Every step returns DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
_BRACKET_ERRORS = 3.0
_BUCKETS = 1024
#: Value cells per factor of e; a cell is about 0.1 % wide.
CELLS = 1024


def value_cell(value: Column) -> Column:
    """A whole number that never falls when the value rises: some thousands for any amounts."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * CELLS)


def approx_quantiles(df: DataFrame, column: str, probs=(0.25, 0.75),
                     accuracy: int = DEFAULT_ACCURACY,
                     names=("q1", "q3")) -> DataFrame:
    """One row with ``percentile_approx`` of ``column`` at each of ``probs``.

    The rank error is at most n / accuracy; each value is one of the inputs.
    """
    approx = F.percentile_approx(F.col(column), list(probs), accuracy)
    row = df.agg(approx.alias("__q"))
    return row.select(*[F.col("__q")[i].cast("double").alias(n)
                        for i, n in enumerate(names)])


def exact_quantiles(df: DataFrame, column: str, probs=(0.25, 0.75),
                    names=("q1", "q3"), accuracy: int = DEFAULT_ACCURACY,
                    buckets: int = _BUCKETS) -> DataFrame:
    """One row with the exact, linearly interpolated quantiles of ``column``.

    With the n non-null values sorted and numbered from 0, the p-quantile
    lies at p * (n - 1). All values are null when there are no rows.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    margin = _BRACKET_ERRORS / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", lows, accuracy).alias("lo"),
        F.percentile_approx("x", highs, accuracy).alias("hi"))
    # One row per quantile (len(probs) rows): bracket and target positions.
    targets = stats.select("n", F.posexplode(F.arrays_zip(
        F.col("lo").alias("lo"), F.col("hi").alias("hi"),
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"))).alias("i", "b"))
    pos = F.col("b.p") * (F.col("n") - 1)
    targets = targets.select(
        "i", F.col("b.lo").alias("lo"), F.col("b.hi").alias("hi"),
        F.floor(pos).alias("k0"), F.ceil(pos).alias("k1"), (pos - F.floor(pos)).alias("frac"))
    per_target = ["i", "lo", "hi", "k0", "k1", "frac"]

    # One grouped pass: per quantile, the rows below the bracket with their
    # largest value, the count of each distinct value inside it, and the
    # smallest value above it. The bracket of a small input (where the sketch
    # is exact) can stop one position short of an interpolation neighbour,
    # since the sketch ranks at p * n and the interpolation at p * (n - 1);
    # those two outside values are the positions just before and after it.
    # The target columns ride along as group keys.
    tagged = values.crossJoin(F.broadcast(targets))
    state = (F.when(F.col("x") < F.col("lo"), F.lit(-1))
             .when(F.col("x") <= F.col("hi"), F.lit(0)).otherwise(F.lit(1)))
    tagged = tagged.select(*per_target, state.alias("state"),
                           F.when(state == 0, F.col("x")).alias("key"), "x")
    counted = tagged.groupBy(*per_target, "state", "key").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("x").alias("min_x"), F.max("x").alias("max_x"))
    width = F.col("hi") - F.col("lo")
    bucket = F.when(width > 0, F.least(F.floor((F.col("key") - F.col("lo")) / width * buckets),
                                       F.lit(buckets - 1))).otherwise(F.lit(0))
    # Bucket -1 holds the rows below and `buckets` the first value above.
    counted = counted.select(
        *per_target, "state",
        F.when(F.col("state") == -1, F.col("max_x")).when(F.col("state") == 1, F.col("min_x"))
        .otherwise(F.col("key")).alias("x"),
        F.when(F.col("state") == 1, F.lit(1)).otherwise(F.col("cnt")).alias("cnt"),
        F.when(F.col("state") == -1, F.lit(-1)).when(F.col("state") == 1, F.lit(buckets))
        .otherwise(bucket).alias("bucket"))
    per_bucket = counted.groupBy("i", "bucket").agg(F.sum("cnt").alias("bucket_cnt"))
    before = Window.partitionBy("i").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most buckets + 1 rows per quantile.
    offsets = per_bucket.withColumn(
        "offset", F.coalesce(F.sum("bucket_cnt").over(before), F.lit(0))).drop("bucket_cnt")
    within = Window.partitionBy("i", "bucket").orderBy("x").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = (counted.join(F.broadcast(offsets), ["i", "bucket"])
              .withColumn("end", F.col("offset") + F.sum("cnt").over(within)))
    # A value inside covers 0-based positions [end - cnt, end - 1]; the value
    # below or above the bracket is known to fill only the position next to it.
    width_covered = F.when(F.col("state") == 0, F.col("cnt")).otherwise(F.lit(1))
    start = F.col("end") - width_covered
    covers_k0 = (start <= F.col("k0")) & (F.col("k0") < F.col("end"))
    covers_k1 = (start <= F.col("k1")) & (F.col("k1") < F.col("end"))
    picked = (ranked.where(covers_k0 | covers_k1).groupBy("i").agg(
        F.min_by("x", "end").alias("v0"), F.max_by("x", "end").alias("v1"),
        F.first("frac").alias("frac")))
    value = F.col("v0") + (F.col("v1") - F.col("v0")) * F.col("frac")
    # A global aggregate always gives one row, with nulls when there is no data.
    return picked.agg(*[F.max(F.when(F.col("i") == i, value)).alias(name)
                        for i, name in enumerate(names)])
