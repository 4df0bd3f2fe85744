"""I-Match fingerprints: documents compared by their informative terms alone.

Terms that occur in very many or almost no documents are left out. The distinct
terms that remain are sorted, and the terms of each of several random lexicon
subsets are hashed together. An edit changes only the subsets it touches.
Subsets come in sizes, small ones for long documents and large ones for short.

Everything runs as built-in column functions. Terms are known by the slot that
they hash to, so the lexicon is a table of fixed size, however large the corpus.
A rare term that shares its slot with a more common one stays with it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1 << 16
#: Terms are kept if log(documents / documents with the term) lies in this band: in one of 12 to one of 1,100 documents.
IDF_BAND = (2.5, 7.0)
#: Each size of subset holds one of so many parts of the lexicon.
PARTS = (4, 16, 64, 256)
#: Subsets of each size, at most.
SUBSETS = 8
EMPTY = "--------"


def _slots(text: Column) -> Column:
    """The distinct term slots of a text. Terms are runs without white space and punctuation."""
    terms = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda t: t != "")
    return F.array_distinct(F.transform(terms, lambda t: F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int")))


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> list[int]:
    """The term slots within the band, over all rows of ``docs`` (text), as a bit map of 64-bit words."""
    counts = docs.select(F.explode(_slots(F.col("text"))).alias("slot")).groupBy("slot").count()
    total = docs.count()
    words = [0] * (SLOTS // 64)
    for slot, count in counts.collect():  # one row for each slot at most
        if band[0] <= math.log(total / count) <= band[1]:
            words[slot // 64] |= 1 << slot % 64
    return [w - (1 << 64) if w >> 63 else w for w in words]


def fingerprint(text: Column, words: list[int]) -> Column:
    """The text's subset hashes, as an array of strings; ``EMPTY`` for a subset without terms."""
    held = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    kept = F.array_sort(F.filter(_slots(text), lambda s: F.getbit(
        F.element_at(held, F.shiftright(s, 6) + 1), s.bitwiseAND(63)) == 1))
    # A term's place within the lexicon's random parts.
    mixed = F.transform(kept, lambda s: F.xxhash64(s).bitwiseAND(0xFFFFFF))

    def subset(terms: Column, parts: int, k: int) -> Column:
        own = F.filter(terms, lambda t: t.bitwiseAND(parts - 1) == k)
        return F.when(F.size(own) > 0, F.lpad(F.lower(F.hex(F.xxhash64(own).bitwiseAND(0xFFFFFFFF))), 8, "0")).otherwise(EMPTY)

    def subsets(terms: Column, parts: int) -> Column:
        # The transform over one element binds the terms of all these subsets once.
        some = F.filter(terms, lambda t: t.bitwiseAND(parts - 1) < SUBSETS)
        return F.flatten(F.transform(F.array(some), lambda own: F.array(
            *(subset(own, parts, k) for k in range(min(parts, SUBSETS))))))

    return F.flatten(F.transform(F.array(mixed), lambda terms: F.concat(*(subsets(terms, parts) for parts in PARTS))))


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: the share of equal subsets among those with terms, for the size of subset where it is highest.

    Fewer than four subsets with terms count as four: a single common term is weak evidence.
    """
    shares, start = [], 1
    for parts in PARTS:
        n = min(parts, SUBSETS)
        pairs = F.filter(F.arrays_zip(F.slice(one, start, n).alias("a"), F.slice(other, start, n).alias("b")),
                         lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
        equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        shares.append(F.coalesce(equal / F.greatest(F.size(pairs), F.lit(4)), F.lit(0.0)))
        start += n
    return F.when(one == other, 1.0).otherwise(F.greatest(*shares))


def id_ranges(docs: DataFrame, parts: int) -> Column:
    """A number for each row's range of doc_id, in order; about ``parts`` ranges with equally many rows.

    Rows without an id come first, in ranges of their own.
    """
    bounds = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], max(10_000, 20 * parts))).first()[0]
    held = F.split(F.lit(",".join(map(str, sorted(set(bounds or [0]))))), ",").cast("array<bigint>")
    return F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64(*docs.columns), F.lit(parts))).otherwise(
        F.size(F.filter(held, lambda bound: bound < F.col("doc_id"))))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column> from the row with the next larger doc_id; the last row's next is the first.

    Ids are numbers. Rows are dealt into ranges of ids, so that no task orders
    them all; only each range's first row is handed to the range before.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.withColumn("_range", id_ranges(docs, parts))
    order = Window.partitionBy("_range").orderBy("doc_id")
    whole = F.struct(*columns)
    ordered = dealt.withColumn("_next", F.lead(whole).over(order)).withColumn("_place", F.row_number().over(order))
    ranges = Window.orderBy("_range")  # one row for each range
    firsts = (ordered.where("_place = 1").select("_range", whole.alias("_first"))
              .select("_range", F.coalesce(F.lead("_first").over(ranges), F.first("_first").over(ranges)).alias("_wrap")))
    return (ordered.join(firsts, "_range").withColumn("_next", F.coalesce("_next", "_wrap"))
            .select(*docs.columns, *(F.col(f"_next.{c}").alias(f"next_{c}") for c in columns)))
