"""Assignment of rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, without a ring
table. When shards are appended, a row keeps its shard or moves to a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

#: The published generator: key -> key * MULTIPLIER + 1, modulo 2 ** 64.
MULTIPLIER = 2862933555777941757
#: Jumps tried for every row; the few rows that need more go on to the exact bound.
USUAL_JUMPS = 16

_LOW = 0xFFFFFFFF


def _times(x: Column, factor: int) -> Column:
    """x * factor modulo 2 ** 32, for 32-bit values, without overflow."""
    high = F.shiftright(x, 16) * F.lit(factor)
    return (x.bitwiseAND(0xFFFF) * F.lit(factor) + F.shiftleft(high.bitwiseAND(0xFFFF), 16)).bitwiseAND(_LOW)


def _next_key(key: Column) -> Column:
    """key * MULTIPLIER + 1 modulo 2 ** 64, in 32-bit halves: a plain product would overflow."""
    low, high = key.bitwiseAND(_LOW), F.shiftrightunsigned(key, 32)
    factor_high, factor_low = MULTIPLIER >> 32, MULTIPLIER & _LOW
    upper = F.shiftright(low, 16) * F.lit(factor_low)
    start = low.bitwiseAND(0xFFFF) * F.lit(factor_low) + F.shiftleft(upper.bitwiseAND(0xFFFF), 16) + F.lit(1)
    carried = (F.shiftright(start, 32) + F.shiftright(upper, 16)
               + _times(high, factor_low) + _times(low, factor_high)).bitwiseAND(_LOW)
    return F.shiftleft(carried, 32).bitwiseOR(start.bitwiseAND(_LOW))


def jump_shards(key: Column, shards: int) -> Column:
    """A struct of the key's shard among ``shards`` and, as ``grown``, among one more."""
    def jump(state: Column, _: Column) -> Column:
        at, following = state["next"], _next_key(state["key"])
        further = F.floor((at + 1) * (F.lit(2.0 ** 31) / (F.shiftrightunsigned(following, 33) + 1)))
        moved = F.struct(following.alias("key"), F.when(at < shards, at).otherwise(state["shard"]).alias("shard"),
                         at.alias("grown"), further.alias("next"))
        return F.when(at <= shards, moved).otherwise(state)

    zero = F.lit(0).cast("bigint")
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(USUAL_JUMPS, shards + 1))),
                        F.struct(key.cast("bigint").alias("key"), zero.alias("shard"), zero.alias("grown"),
                                 zero.alias("next")), jump)
    if shards + 1 > USUAL_JUMPS:
        state = F.transform(F.array(state), lambda s: F.when(s["next"] > shards, s).otherwise(
            F.aggregate(F.sequence(F.lit(USUAL_JUMPS), F.lit(shards)), s, jump)))[0]
    return state


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard, by its doc_id.

    Returns doc_id, size (bytes of the text plus 16), text_crc32, law ("key"),
    shard (0 to ``shards`` - 1), slot (the row's place in its shard, without
    gaps from 0) and grown_shard (its shard if one more is appended). A null
    text has no bytes. Ids other than integers count by their 64-bit hash, and
    a null id counts as 0. Equal ids share a shard and have slots of their own.
    """
    spark = docs.sparkSession
    whole = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    key = F.coalesce(F.col("doc_id") if whole else F.xxhash64("doc_id"), F.lit(0))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A shard is numbered in parts, so that none is sorted in a single task.
    placed = (docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), jump_shards(key, shards).alias("place"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))
        .select("doc_id", "size", "text_crc32", F.col("place.shard").cast("int").alias("shard"),
                F.col("place.grown").cast("int").alias("grown_shard"), "part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return (placed.withColumn("within", within).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("within") - 1).alias("slot"), "grown_shard"))
