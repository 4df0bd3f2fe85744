"""Mixing of sources to target weights, in shards that each hold the whole mix.

The documents of a source, in an order drawn by hash, form one line of words.
The mix takes words from its start, as many as the source's target, and goes
round again where the target exceeds the source. What it takes is cut into
blocks. A splitting tree decides how many blocks of each source every shard
gets: it halves the shards again and again, and draws the half's blocks from all
that are left (a multivariate hypergeometric draw), so the quotas always add up.
The blocks of a source are then permuted and dealt out by these quotas, and each
shard shuffles its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import gcd

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch
from salesmart.llm.text_arrays import IS_SPACE

#: Parts of a source that are put in order separately.
PARTS = 4096
#: Above this number of blocks, blocks grow instead: the draws are exact up to 10 ** 9.
MOST_BLOCKS = 10 ** 8

_PLAN = """source string, source_size bigint, target double, words bigint, block_words bigint, blocks bigint,
           step bigint, shift bigint, starts array<bigint>"""


def capped_targets(sizes: np.ndarray, weights: np.ndarray, share: float, cap: float) -> np.ndarray:
    """``share`` of all sizes, divided by weight; what exceeds ``cap`` times a size goes to the others."""
    targets, limits = np.zeros(len(sizes)), cap * sizes
    rest, free = share * sizes.sum(), np.ones(len(sizes), bool)
    while free.any():
        targets[free] = rest * weights[free] / weights[free].sum()
        over = free & (targets > limits)
        if not over.any():
            break
        targets[over] = limits[over]
        rest -= limits[over].sum()
        free &= ~over
    return targets


def split_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) that each shard (columns) gets."""
    quotas = np.zeros((len(blocks), shards), np.int64)

    def split(left: np.ndarray, first: int, end: int) -> None:
        if end - first == 1:
            quotas[:, first] = left
            return
        middle = (first + end) // 2
        half = int(left.sum()) * (middle - first) // (end - first)
        drawn = np.random.default_rng([seed, first, end]).multivariate_hypergeometric(left, half)
        split(drawn, first, middle)
        split(left - drawn, middle, end)

    if len(blocks):
        split(blocks, 0, shards)
    return quotas


def _plan(sources: DataFrame, weights, share: float, cap: int, shards: int, block_words: int, seed: int) -> DataFrame:
    """What the mix takes of each source, and where its blocks go; one row per source."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame({"source": [], "source_size": []}), *batches], ignore_index=True)
        table = table.sort_values("source", key=lambda c: c.map(lambda s: (s is None, s or "")), ignore_index=True)
        sizes = table["source_size"].to_numpy(np.int64)
        by_source = ([weights[s] for s in table["source"]] if isinstance(weights, Mapping)
                     else np.resize(np.array(weights, float), len(table)))
        targets = capped_targets(sizes, np.array(by_source, float), share, cap)
        words = np.minimum(np.rint(targets).astype(np.int64), cap * sizes)
        size = max(block_words, -(-int(words.sum()) // MOST_BLOCKS))
        blocks = -(-words // size)
        quotas = split_quotas(blocks, shards, seed)
        rng = np.random.default_rng(seed)
        steps, shifts = [], []
        for n in blocks.tolist():
            # A step without a common divisor visits every block once.
            step = int(rng.integers(1, max(n, 2)))
            while gcd(step, n) > 1:
                step += 1
            steps.append(step)
            shifts.append(int(rng.integers(0, max(n, 1))))
        yield table.assign(
            source_size=sizes, target=targets, words=words, block_words=size, blocks=blocks, step=steps, shift=shifts,
            starts=list(quotas.cumsum(axis=1) - quotas))

    return sources.coalesce(1).mapInPandas(draw, _PLAN)


def _pieces(cap: int) -> Column:
    """The parts of a document that the mix takes, with the block and shard of each."""
    def in_block(begin: Column, end: Column, lap_start: Column):
        def piece(block: Column) -> Column:
            first = F.greatest(block * F.col("__plan.block_words"), begin)
            dealt = (block * F.col("__plan.step") + F.col("__plan.shift")) % F.col("__plan.blocks")
            return F.struct(
                (F.size(F.filter("__plan.starts", lambda s: s <= dealt)) - 1).alias("shard"), block.alias("block"),
                (first - lap_start).alias("first_word"),
                (F.least((block + 1) * F.col("__plan.block_words"), end) - first).alias("words"))
        return piece

    def in_lap(lap: Column) -> Column:
        lap_start = lap * F.col("__plan.source_size") + F.col("__start")
        end = F.least(lap_start + F.col("size"), F.col("__plan.words"))
        blocks = F.sequence(F.floor(lap_start / F.col("__plan.block_words")), F.floor((end - 1) / F.col("__plan.block_words")))
        return F.when(end > lap_start, F.transform(blocks, in_block(lap_start, end, lap_start)))

    laps = F.array(*[F.lit(k).cast("bigint") for k in range(cap)])
    return F.flatten(F.filter(F.transform(laps, in_lap), lambda found: found.isNotNull()))


def mix_sources(docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float], share: float = 1.5, cap: int = 2,
                shards: int = 40, block_words: int = 4096, seed: int = 1) -> DataFrame:
    """Decide which words of every document go into a mix, and into which shard.

    ``docs`` holds doc_id, text and source. ``weights`` is given by source, or in
    the order of the sources, null last, and then repeats. The mix has ``share``
    times the words of all documents and takes none more than ``cap`` times.

    Returns the columns of ``docs`` and, in place of any of the same name: size
    (words; none in a null text), source_size, target (words the source should
    give) and pieces, an array of shard, block, first_word and words. The pieces
    of a source add up to its target, rounded. A null source is a source, repeated
    rows count each, and a document without words has no pieces. The result
    depends on the rows and the seed alone, not on their order.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    added = ["size", "source_size", "target", "pieces"]
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        *[c for c in docs.columns if c not in added],
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        key.alias("__key"), F.pmod(key, F.lit(PARTS)).cast("int").alias("__part"))
    parts = scratch.save(sized.groupBy("source", "__part").agg(F.sum("size").alias("n")), "parts")
    plan = scratch.save(_plan(parts.groupBy("source").agg(F.sum("n").alias("source_size")),
                              weights, share, cap, shards, block_words, seed), "plan")
    before = Window.partitionBy("source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("__of"), F.col("__part").alias("__p"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__part_start"))
    within = Window.partitionBy("source", "__part").orderBy("__key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumn("__end", F.sum("size").over(within))
              .join(starts, F.col("source").eqNullSafe(F.col("__of")) & (F.col("__part") == F.col("__p"))).drop("__of", "__p")
              .join(plan.select(F.col("source").alias("__of"), F.struct(*plan.columns).alias("__plan")),
                    F.col("source").eqNullSafe(F.col("__of")))
              .withColumn("__start", F.col("__part_start") + F.col("__end") - F.col("size")))
    return placed.select(*sized.columns[:-2], "__plan.source_size", "__plan.target", _pieces(cap).alias("pieces"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each piece; the pieces of one lap join up to the whole text."""
    for batch in batches:
        rows = []
        for doc_id, source, text, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            space = IS_SPACE[np.frombuffer(text, np.uint8)]
            starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
            bounds = np.r_[0, starts[1:], len(text)]
            rows += [{"shard": p["shard"], "source": source, "block": p["block"], "doc_id": doc_id, "first_word": p["first_word"],
                      "text": text[bounds[p["first_word"]]:bounds[p["first_word"] + p["words"]]]} for p in pieces]
        yield pa.RecordBatch.from_pylist(rows, _CUT)


_CUT = pa.schema([("shard", pa.int32()), ("source", pa.string()), ("block", pa.int64()), ("doc_id", pa.int64()),
                  ("first_word", pa.int64()), ("text", pa.binary())])


def write_mix(mixed: DataFrame, path: str, seed: int = 1) -> None:
    """Write the shards of a mix to the new folder ``path``, each with its blocks in random order.

    Rows hold shard, place (of the block in the shard), source, block, doc_id,
    first_word and text. A large shard has several files, in order.
    """
    cut = mixed.where(F.size("pieces") > 0).select(
        F.col("doc_id").cast("bigint"), "source", F.col("text").cast("binary").alias("text"), "pieces").mapInArrow(
        _cut, "shard int, source string, block bigint, doc_id bigint, first_word bigint, text binary")
    order = ["shard", "place", "source", "block", "doc_id", "first_word"]
    (cut.withColumn("text", F.col("text").cast("string")).withColumn("place", F.xxhash64(F.lit(seed), "source", "block"))
     .select(*order, "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("shard").parquet(path))
