"""Audit of how the vocabulary of each source differs from the others.

Terms are runs of letters; only A-Z is lower-cased. One ``bytes.translate``
lowers the letters and blanks everything else, ``bytes.split`` gives the terms,
and a ``Counter`` per document gives their frequencies. Everything after that
works on sparse counts: one row for each term that a source really uses.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch

#: ASCII letters in lower case and all bytes of other characters; the rest becomes a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of one text that are split at once, and counts that a task holds before it hands them on.
SLICE_BYTES = 1 << 20
HELD_COUNTS = 200_000
#: Shares are whole numbers of this unit, so that all arithmetic is exact.
SHARE_UNIT = 10 ** 9

_COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
                      ("count", pa.int64()), ("documents", pa.int64())])


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    letters, counts, start = text.translate(LETTERS), Counter(), 0
    while start < len(letters):
        end = letters.find(b" ", start + SLICE_BYTES)
        end = len(letters) if end < 0 else end
        counts.update(letters[start:end].split())
        start = end
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts per language and source; the empty term stands for the group itself."""
    held: dict[tuple[str, str, bytes], list[int]] = {}

    def handed_on() -> pa.RecordBatch:
        keys = zip(*held) if held else ((), (), ())
        numbers = zip(*held.values()) if held else ((), ())
        columns = [pa.array(list(values), kind) for values, kind in zip((*keys, *numbers), _COUNTED.types)]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_COUNTED)

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            held.setdefault((lang, source, b""), [0, 0])[1] += 1
            for term, n in term_counts(text).items():
                cell = held.setdefault((lang, source, term), [0, 0])
                cell[0] += n
                cell[1] += 1
            if len(held) > HELD_COUNTS:
                yield handed_on()
    yield handed_on()


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all terms, rounded down; decimals hold the product of any count."""
    return F.expr(f"""1 + cast({count} + 2 as decimal(20, 0)) * cast({SHARE_UNIT} as decimal(10, 0))
        div cast(greatest({total} + 2 * {terms}, 1) as decimal(20, 0))""")


def _distance(p: str, q: str) -> Column:
    """What one term adds to the distance of two vocabularies; the same both ways."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed distance of every two sources of a language.

    A term that a source lacks has the source's ``p0`` there. So the sum starts
    with every term as if both lacked it, is corrected for the terms that one of
    them has (once for each count, not for each term), and then for the terms
    that both have. Only the last step meets terms, and only used ones.
    """
    a = groups.select("lang", F.col("source").alias("a"), F.col("p0").alias("a0"), "terms")
    b = groups.select("lang", F.col("source").alias("b"), F.col("p0").alias("b0"))
    lacking = a.join(b, "lang").where("a < b").select("lang", "a", "b", (F.col("terms") * _distance("a0", "b0")).alias("value"))
    used = kept.groupBy("lang", F.col("source").alias("a"), "p", F.col("p0").alias("a0")).agg(F.count("*").alias("n"))
    one_sided = used.join(b, "lang").where("a != b").select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.col("n") * (_distance("p", "b0") - _distance("a0", "b0"))).alias("value"))
    left = kept.select("lang", "term", F.col("source").alias("a"), F.col("p").alias("pa"), F.col("p0").alias("a0"))
    right = kept.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("pb"), F.col("p0").alias("b0"))
    shared = left.join(right, ["lang", "term"]).where("a < b").select(
        "lang", "a", "b", (_distance("pa", "pb") - _distance("pa", "b0") - _distance("a0", "pb")
                           + _distance("a0", "b0")).alias("value"))
    sums = lacking.union(one_sided).union(shared).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return sums.select("lang", F.explode(ends).alias("end"), "value").select("lang", "end.*", "value")


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and by which terms.

    ``docs`` holds text, lang and source; nulls count as empty and other columns
    are ignored. A language keeps the terms that occur in ``min_documents`` of
    its documents, repeated rows included. A term's share in a group is smoothed
    by two occurrences. Returns lang, source, part, item, value and rank:

    - part ``pair``: each other source of the language, with the distance of the
      two vocabularies (0 if the language keeps no term), farthest first;
    - part ``term``: the ``top_terms`` terms that the source uses more than its
      language does, by what they add to the distance from it.

    Equal values are ordered by item. A source without terms has pairs only, and
    an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    counted = docs.select(*named, text).mapInArrow(
        _count_batches, "lang string, source string, term binary, count bigint, documents bigint")
    cells = (counted.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
             .withColumn("found_in", F.sum("documents").over(Window.partitionBy("lang", "term"))))
    # The empty term has a row for every group, which counts its documents.
    cells = scratch.save(cells.where((F.col("found_in") >= min_documents) | (F.col("term") == F.lit(b""))).select(
        "lang", "source", F.col("term").cast("string").alias("term"), "count"), "cells")
    used = cells.where("term != ''")
    languages = used.groupBy("lang", "term").agg(F.sum("count").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (cells.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(languages, "lang", "left")
              .fillna(0, ["terms", "lang_total"]).withColumn("p0", _share("0", "total", "terms")))
    groups = scratch.save(groups, "groups")
    kept = used.join(groups, ["lang", "source"]).withColumn("p", _share("count", "total", "terms"))

    in_lang = used.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    terms = (kept.join(in_lang, ["lang", "term"]).withColumn("q", _share("lang_count", "lang_total", "terms"))
             .where("p > q").select("lang", "source", F.col("term").alias("item"), _distance("p", "q").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    # Spark keeps only the first terms of each group before it sorts a group in one task.
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _pair_distances(kept, groups).withColumn("rank", F.row_number().over(by_value))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")
