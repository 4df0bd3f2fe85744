"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Every distinct set of word shingles gets a signature of 16-bit MinHash slots.
The signature is cut into chunks. Two signatures that differ in at most
``chunks * (errors + 1) - 1`` slots agree, in at least one chunk, on all but
``errors`` slots (pigeonhole); every way of leaving out that many slots of a
chunk is an index key, so each such pair meets under a key. Pairs that meet are
confirmed on their full shingle sets.

Groups are joined without listing all their pairs. Every set is first compared
with one leader it shares a key with, and linked sets are merged into
components. Rounds with other leaders follow while each settles a tenth of the pairs
that share a key but not a component.

The rest are compared by how they depart from the leader of their key. Two sets
of which one is not linked with the leader can only be linked if they depart
from it in the same way: they share shingles that it lacks, or lack the same
ones of its own. So they are joined on a few of these departures, as few as the
similarity limit allows. Copies that were each changed in their own way never
meet, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import text_arrays as T
from salesmart.llm.components import components
from salesmart.llm.scratch import Scratch

CHUNKS = 10
CHUNK_SLOTS = 4
CHUNK_ERRORS = 1
#: Open pairs that are left to the comparison by departures without another round of leaders.
OPEN_PAIRS = 100_000
#: Pairs of sets that one array operation covers.
PAIR_ROWS = 128


def slot_minima(sets: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """A 16-bit MinHash per row and slot; rows without shingles have zeros."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, slots, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    minima = np.zeros((len(offsets) - 1, slots), np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        for k, factor in enumerate(factors):
            minima[filled, k] = np.minimum.reduceat(sets * factor, offsets[filled])
    return (T.mix(minima) >> np.uint64(48)).astype(np.uint16)


def index_keys(signatures: np.ndarray, chunks: int, errors: int) -> np.ndarray:
    """One key for each chunk and each choice of slots that may differ."""
    width = signatures.shape[1] // chunks
    keys = []
    for chunk in range(chunks):
        for kept in combinations(range(width), width - errors):
            key = np.full(len(signatures), len(keys) + 1, np.uint64)
            for slot in kept:
                key = T.mix(key * np.uint64(65599) + signatures[:, chunk * width + slot])
            keys.append(key)
    return np.stack(keys, axis=1)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketcher(words: int, chunks: int, width: int, errors: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.text_slices(batch.column(1)):
                sets, first = T.shingles(data, offsets, words)
                count = np.diff(first)
                signatures = slot_minima(sets, first, chunks * width)
                keys = index_keys(signatures, chunks, errors)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(sets + np.uint64(salt)))])
                        for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[rows], pa.array(count),
                    *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                    _lists(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])
    return sketch


def _set_builder(words: int) -> Callable:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.text_slices(batch.column(1)):
                sets, first = T.shingles(data, offsets, words)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], _lists(sets, first)], ["node", "shingles"])
    return build


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches: arrays over thousands of pairs of sets would fill a task's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAIR_ROWS):
            yield batch.slice(start, PAIR_ROWS)


def _confirmer(percent: int, slots: int, distance: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            sides = []
            for column in (batch.column(2), batch.column(3)):
                offsets = column.offsets.to_numpy()
                sets = column.values.to_numpy()[offsets[0]:offsets[-1]].view(np.uint64)
                sides.append((sets, offsets - offsets[0]))
            (a, first_a), (b, first_b) = sides
            near = (slot_minima(a, first_a, slots) != slot_minima(b, first_b, slots)).sum(axis=1) <= distance
            keep = np.zeros(batch.num_rows, bool)
            for i in np.flatnonzero(near):
                one, other = a[first_a[i]:first_a[i + 1]], b[first_b[i]:first_b[i + 1]]
                both = np.sort(np.concatenate([one, other]))
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return confirm


def _departures(percent: int) -> Callable:
    """The shingles in which each set departs from its leader's: those that it adds and those that it lacks."""
    def depart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            origins, owns, sizes, linked, items = [], [], [], [], []
            for own, lead in zip(batch.column(2), batch.column(3)):
                own, lead = (x.values.to_numpy().view(np.uint64) for x in (own, lead))
                items.append(np.setxor1d(own, lead, assume_unique=True))
                shared = (len(own) + len(lead) - len(items[-1])) // 2
                origins.append(T.mix(lead).sum(dtype=np.uint64))
                owns.append(T.mix(own).sum(dtype=np.uint64))
                sizes.append(len(own))
                linked.append(100 * shared >= percent * (shared + len(items[-1])))
            offsets = np.cumsum([0, *map(len, items)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (origins, owns)),
                pa.array(sizes, pa.int64()), pa.array(linked, pa.bool_()),
                _lists(np.concatenate([np.zeros(0, np.uint64), *items]), offsets),
            ], ["a", "b", "origin", "own", "size", "linked", "items"])
    return depart


def _departing_alike(departures: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components whose departures from one leader overlap enough for a link.

    Linked sets differ in at most ``(100 - percent) / (100 + percent)`` of their
    summed sizes. What they differ in is what they depart in, less twice what
    they share of it. That gives the least number of shared departures. With
    the rarest first, the first shared one has to leave room for the others on
    both sides; what nearly all sets have in common comes last and is not needed.
    """
    items = departures.select("a", "origin", "own", "size", F.size("items").alias("departed"),
                              F.explode("items").alias("item"))
    # What no other set departs in joins nothing, but takes the first places.
    shared = items.groupBy("origin", "item").agg(F.count("*").alias("held")).where("held > 1")
    last_first = Window.partitionBy("a", "origin", "own").orderBy(F.desc("held"), F.desc("item"))
    marks = (items.join(shared, ["origin", "item"])
             .withColumn("place", F.col("departed") - F.dense_rank().over(last_first))
             .where(f"{percent} * place <= {100 - percent} * size")
             .join(component, F.col("a") == F.col("node")))
    # The side that departs less needs only its first few.
    few = marks.where(f"{2 * percent} * place <= {100 - percent} * size and {100 + percent} * place <= 100 * departed")
    one, other = (side.select("origin", "item", *(F.col(c).alias(f"{c}_{x}") for c in
                                                  ("node", "component", "size", "departed", "place")))
                  for side, x in ((few, "a"), (marks, "b")))
    needed = f"({100 + percent} * (departed_a + departed_b) - {100 - percent} * (size_a + size_b))"
    return (one.join(other, ["origin", "item"])
            .where("component_a <> component_b and struct(departed_a, node_a) < struct(departed_b, node_b)")
            .where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
            .where(f"{2 * (100 + percent)} * least(departed_a - place_a, departed_b - place_b) >= {needed}")
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80, chunks: int = CHUNKS,
                              chunk_slots: int = CHUNK_SLOTS, chunk_errors: int = CHUNK_ERRORS) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (whether it is its
    component's smallest). Null and blank texts have no shingles and no links.
    Rows that share a doc_id count as one document; a null doc_id stays alone
    and is kept.

    A pair at the similarity limit exceeds the guaranteed signature distance,
    19 of 40 slots by default, with a chance of about 1 in 100,000; more
    chunks lower it.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    slots, distance = chunks * chunk_slots, chunks * (chunk_errors + 1) - 1
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketches = scratch.save(texts.mapInArrow(
        _sketcher(words, chunks, chunk_slots, chunk_errors),
        f"doc_id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"), "sketches")

    same = ["set_a", "set_b", "n_shingles"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = scratch.save(filled.groupBy(same).agg(F.min("doc_id").alias("node")), "classes")
    keyed = (filled.join(classes.select("node").distinct(), F.col("doc_id") == F.col("node"), "left_semi")
             .select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")))
    shared = (keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
              .where("low < high").select("key", "size"))
    met = scratch.save(keyed.join(shared, "key").distinct(), "met")
    # The text that others were copied from meets more sets than any copy does: it leads first.
    members = scratch.save(met.join(met.groupBy("node").agg(F.sum("size").alias("company")), "node")
                           .select("key", "node", "company"), "members")
    scratch.drop("met")
    nodes = members.select("node").distinct()
    sets = scratch.save(
        texts.join(nodes, F.col("doc_id") == F.col("node"), "left_semi")
        .mapInArrow(_set_builder(words), f"node {id_type}, shingles array<bigint>"), "sets")

    # Shingles that no other set has bound a set's overlap with every other one. In a group of texts that are
    # alike but not alike enough, this rules out nearly all pairs before any is formed.
    alone = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
             .groupBy("node").agg(F.count("*").alias("own")))
    sizes = sets.groupBy("node").agg(F.max(F.size("shingles")).alias("size"), F.count("*").alias("rows"))
    # An id with several texts has no such bound.
    bounds = sizes.join(alone, "node", "left").select(
        "node", F.when(F.col("rows") == 1, F.col("size")).alias("size"), F.coalesce("own", F.lit(0)).alias("own"))
    members = scratch.save(
        members.join(bounds, "node").where(f"size is null or 100 * (size - own) >= {percent} * size"), "linkable")
    scratch.drop("members")

    def with_sets(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return with_sets(pairs).mapInArrow(_confirmer(percent, slots, distance), f"a {id_type}, b {id_type}")

    def merge(component: DataFrame, links: DataFrame, name: str) -> DataFrame:
        """Join the components that ``links`` (a, b) connect."""
        ends = (links.join(component.toDF("a", "from"), "a").join(component.toDF("b", "to"), "b")
                .select(F.col("from").alias("a"), F.col("to").alias("b")))
        joined = components(ends, scratch, f"stars-{name}").toDF("component", "whole")
        return scratch.save(component.join(joined, "component", "left")
                            .select("node", F.coalesce("whole", "component").alias("component")), f"components-{name}")

    # Rows that share an id are one document: its classes are linked through it.
    ids = filled.join(classes, same).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    several = ids.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low < high")
    component = classes.select("node", F.col("node").alias("component")).distinct()
    split = scratch.save(ids.join(several, "a").select("low", "b").toDF("a", "b"), "split-ids")
    if not split.isEmpty():
        component = merge(component, split, "ids")
    turn, before, last = 0, None, False
    while not last:
        placed = scratch.save(members.join(component, "node"), f"placed-{turn}")
        chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1000)) + 1 if turn else F.lit(1)
        groups = placed.groupBy("key", "component").agg(
            F.count("*").alias("n"), F.max(F.struct((F.col("company") * chance).alias("weight"), "node")).alias("leader"))
        mixed = scratch.save(
            groups.groupBy("key").agg(
                F.sum("n").alias("size"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count("*").alias("parts"),
                F.max(F.struct("leader", "component")).alias("first"))
            .where("parts > 1").select("key", F.expr("(size * size - within) / 2").alias("open"), F.col("first.leader")
                                       .alias("leader"), F.col("first.component").alias("its")), f"mixed-{turn}")
        unsure = mixed.agg(F.sum("open")).first()[0] or 0
        last = before is not None and unsure > 0.9 * float(before) or unsure <= OPEN_PAIRS
        before = unsure
        rest = placed.join(mixed, "key")
        if last:  # every pair that could still join two components
            # The set with most company is nearest to what the others have in common, so they depart from it least.
            best = rest.groupBy("key").agg(F.max(F.struct("company", "node")).getField("node").alias("b"))
            led = rest.select("key", F.col("node").alias("a")).join(best, "key").where("a <> b").select("a", "b").distinct()
            departures = scratch.save(with_sets(led).mapInArrow(
                _departures(percent), f"a {id_type}, b {id_type}, origin bigint, own bigint, size bigint, "
                                      "linked boolean, items array<bigint>"), "departures")
            to_leaders = departures.where("linked").select("a", "b")
            if not to_leaders.isEmpty():
                component = merge(component, to_leaders, "leaders")
            pairs = _departing_alike(departures, component, percent)
        else:  # one leader for each set
            pairs = (rest.where("component <> its").groupBy(F.col("node").alias("a"))
                     .agg(F.max("leader").getField("node").alias("b")))
        found = scratch.save(confirmed(pairs), f"found-{turn}")
        if not found.isEmpty():
            component = merge(component, found, str(turn))
        scratch.drop(f"placed-{turn}", f"mixed-{turn}", f"found-{turn}")
        turn += 1
    # A component's name is the smallest id of all its documents, which its smallest class holds.
    placed = classes.join(component, "node").select(*same, F.col("component").alias("component_id"))
    return (sketches.join(placed, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
