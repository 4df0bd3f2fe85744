"""Removal of long byte strings that repeat anywhere in a corpus.

A string of ``length`` bytes that starts at two places is removed at both. The
search narrows in three steps, each exact:

1. Every window of ``length`` bytes is named by the smallest hash among the
   short strings inside it, its anchor. Neighbouring windows with one anchor
   form a cell, so equal windows always lie in cells of equal anchors. An
   anchor that occurs once rules out its cells. Cells whose whole text is equal
   everywhere repeat as a whole.
2. The other cells are cut into blocks of ``BLOCK`` windows that share a core.
   A block is then a short string: the bytes left of the core, the core as one
   symbol, and the bytes right of it. Equal blocks are counted first.
3. Blocks that share a core but differ are put through a suffix array, in which
   equal windows are neighbours. A core that very many blocks share would fill
   one array; its windows are counted instead, each under its place and the
   bytes beside the core, so they spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import text_arrays as T
from salesmart.llm.scratch import Scratch, temporary_tables
from salesmart.llm.suffix_array import suffix_array

#: Windows in a block; each is as many symbols long, the core being one of them.
BLOCK = 16
#: Symbols that one suffix array covers, up to those of one more core.
ARRAY_SYMBOLS = 200_000
#: Blocks of one core that a suffix array takes.
CORE_BLOCKS = 1000
#: Bytes that stand for a word where whole words are compared.
WORD_BYTES = 8

KEYS = ["id_key", "text_key"]
_KEYS = "id_key bigint, text_key bigint"


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def _cells(length: int, read: Callable) -> Callable:
    """Cells of each text: anchor and text hash, first and last window, anchor's place."""
    anchor = length // 4

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in read(batch.column(2)):
                if len(data) < length:
                    continue
                rolling = T.RollingHash(data)
                hashes = rolling.windows(anchor)
                ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
                chosen = (_running_minimum(ranked, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
                inside = np.arange(len(chosen)) + length <= offsets[row + 1]
                new = np.ones(len(chosen) + 1, bool)
                new[1:-1] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
                edges = np.flatnonzero(new)
                first, last = edges[:-1], edges[1:] - 1
                first, last = first[inside[first]], last[inside[first]]
                at, own = chosen[first], row[first]
                whole = rolling.ranges(first, last + length) ^ T.mix((at - first).astype(np.uint64) + np.uint64(1))
                take = pa.array(own + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(hashes[at].view(np.int64)),
                     pa.array(whole.view(np.int64)),
                     *(pa.array((x - offsets[own]).astype(np.int32)) for x in (first, last, at))],
                    ["id_key", "text_key", "anchor", "whole", "first", "last", "at"])
    return find


def _blocks(length: int, read: Callable) -> Callable:
    """Blocks of the contested cells of each text."""
    core_length = length - BLOCK + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            bounds = lists.offsets.to_numpy()
            first, last, at = (lists.values.field(k).to_numpy() for k in range(3))
            for rows, data, offsets in read(batch.column(2)):
                own = slice(bounds[rows.start], bounds[rows.stop])
                counts = np.diff(bounds[rows.start:rows.stop + 1])
                row = np.repeat(np.arange(len(counts)), counts)
                start = offsets[row]
                lo, hi, mid = first[own] + start, last[own] + start, at[own] + start
                # Block g of a cell holds the windows that start BLOCK * g to BLOCK * g + BLOCK - 1 before the anchor.
                near, far = (mid - hi) // BLOCK, (mid - lo) // BLOCK
                pieces = far - near + 1
                cell = np.repeat(np.arange(len(row)), pieces)
                g = np.arange(len(cell)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + near[cell]
                core = mid[cell] - BLOCK * g
                lo, hi = np.maximum(lo[cell], core - BLOCK + 1), np.minimum(hi[cell], core)
                name = T.RollingHash(data).ranges(core, core + core_length)
                text = data.tobytes()
                end = core + core_length
                take = pa.array(row[cell] + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(name.view(np.int64)),
                     pa.array([text[a:b] for a, b in zip(lo.tolist(), core.tolist())], pa.binary()),
                     pa.array([text[a:b] for a, b in zip(end.tolist(), (hi + length).tolist())], pa.binary()),
                     pa.array((lo - start[cell]).astype(np.int32))],
                    ["id_key", "text_key", "core", "before", "after", "first"])
    return cut


def _repeated_windows(core: np.ndarray, before: list[bytes], after: list[bytes], times: np.ndarray) -> np.ndarray:
    """For each distinct block, a bit for each of its windows that occurs twice."""
    n = len(core)
    left = np.array([len(x) for x in before])
    size = left + 1 + np.array([len(x) for x in after])
    start = np.cumsum(size + 1) - size - 1
    symbols = np.zeros(int((size + 1).sum()), np.int64)
    flat = np.frombuffer(b"\0".join(a + b"\0" + b for a, b in zip(before, after)) + b"\0", np.uint8)
    symbols[:] = flat.astype(np.int64) + 1
    symbols[start + left] = 257 + np.cumsum(np.concatenate([[0], core[1:] != core[:-1]]))
    symbols[start + size] = 0
    owner = np.repeat(np.arange(n), size + 1)
    window = np.arange(len(symbols)) - start[owner]
    valid = window + BLOCK <= size[owner]
    order = suffix_array(symbols)
    order = order[valid[order]]
    rows = np.lib.stride_tricks.sliding_window_view(symbols, BLOCK)[order]
    new = np.ones(len(order), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    group = np.cumsum(new) - 1
    often = np.bincount(group, weights=times[owner[order]])[group] > 1
    masks = np.zeros(n, np.int64)
    np.bitwise_or.at(masks, owner[order][often], np.int64(1) << window[order][often])
    return masks


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide the blocks of a partition sorted by core, some cores at a time."""
    held: list[pa.RecordBatch] = []
    size = 0

    def decide(table: pa.Table) -> Iterator[pa.RecordBatch]:
        core = table["core"].to_numpy()
        if len(core):
            # The only block of a core repeats as often as it occurs, whole or not at all.
            edge = np.concatenate([[True], core[1:] != core[:-1], [True]])
            alone, times = edge[:-1] & edge[1:], table["times"].to_numpy()
            windows = pc.add(pc.binary_length(table["before"]), pc.binary_length(table["after"])).to_numpy() + 2 - BLOCK
            masks = np.where(alone & (times > 1), (np.int64(1) << windows.astype(np.int64)) - 1, 0)
            shared = table.filter(pa.array(~alone))
            if len(shared):
                masks[~alone] = _repeated_windows(core[~alone], shared["before"].to_pylist(),
                                                  shared["after"].to_pylist(), times[~alone])
            some = pa.array(masks != 0)
            yield from (table.select(["core", "before", "after"]).append_column("windows", pa.array(masks))
                        .filter(some).combine_chunks().to_batches())

    for batch in batches:
        for at in range(0, batch.num_rows, ARRAY_SYMBOLS // (2 * BLOCK)):
            part = batch.slice(at, ARRAY_SYMBOLS // (2 * BLOCK))
            held.append(part)
            size += part.num_rows
            if size * 2 * BLOCK >= ARRAY_SYMBOLS:
                table = pa.Table.from_batches(held)
                core = table["core"].to_numpy()
                cut = int(np.searchsorted(core, core[-1]))
                yield from decide(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = table.num_rows - cut
    if held:
        yield from decide(pa.Table.from_batches(held))


def _counted_windows(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """For each distinct block, a bit for each of its windows that occurs twice, by counting windows."""
    # Window k of a block has the last bytes of ``before`` from k on and as many of ``after`` as fill it up.
    windows = blocks.select("*", F.posexplode(F.expr(
        f"""transform(sequence(0, length(before) + length(after) + 1 - {BLOCK}), k -> struct(
            length(before) - k as place,
            concat(substring(before, k + 1), substring(after, 1, {BLOCK - 1} - length(before) + k)) as beside))""")).alias("k", "window"))
    windows = windows.select("core", "before", "after", "times", "k", "window.*")
    name = ["core", "place", "beside"]
    # Written, so that Spark can broadcast them or split a frequent window's blocks over many tasks.
    twice = scratch.save(windows.groupBy(name).agg(F.sum("times").alias("n")).where("n > 1").select(name), "twice")
    return (windows.join(twice, name).groupBy("core", "before", "after")
            .agg(F.bit_or(F.expr("shiftleft(1L, k)")).alias("windows")))


def _covered(windows: pa.ListArray, rows: slice, offsets: np.ndarray, length: int) -> np.ndarray:
    """Whether each byte of these rows lies in a repeated window."""
    bounds = windows.offsets.to_numpy()[rows.start:rows.stop + 1]
    start = np.repeat(offsets[:-1], np.diff(bounds))
    first, last, mask = (windows.values.field(k).to_numpy()[bounds[0]:bounds[-1]] for k in range(3))
    lo, hi = first + start, last + start
    whole = mask == 0
    k, at = np.nonzero((mask[~whole] >> np.arange(BLOCK)[:, None]) & 1)
    single = lo[~whole][at] + k
    change = (np.bincount(np.concatenate([lo[whole], single]), minlength=offsets[-1] + 1)
              - np.bincount(np.concatenate([hi[whole], single]) + length, minlength=offsets[-1] + 1))
    return np.cumsum(change)[:-1] > 0


def _remover(length: int) -> Callable:
    """Cut the repeated windows out of each text."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.text_slices(batch.column(1)):
                gone = _covered(batch.column(2), rows, offsets, length)
                starts, ends = T.runs(gone, offsets)
                lists_of = np.searchsorted(starts, offsets)
                own_start = np.repeat(offsets[:-1], np.diff(lists_of))
                rest = data[~gone].tobytes()
                cut = np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
                kept = [rest[a:b] for a, b in zip(cut[:-1], cut[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(lists_of.astype(np.int32)), pa.StructArray.from_arrays(
                         [pa.array(starts - own_start), pa.array(ends - own_start)], ["start", "end"])),
                     pa.array(kept, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())],
                    ["doc_id", "n_bytes", "spans", "kept", "kept_sha256"])
    return remove


def _windows(column: str) -> Column:
    """The windows to remove, none if the text has no row of them."""
    return F.coalesce(column, F.array().cast("array<struct<first:int,last:int,bits:bigint>>")).alias(column)


def _repeats(texts: DataFrame, length: int, read: Callable = T.text_slices) -> DataFrame:
    """The repeated windows of each text that has some, as the array ``windows`` under its keys.

    ``texts`` has the keys and the text, which ``read`` turns into slices of bytes.
    """
    scratch = Scratch(texts.sparkSession, "repeats")
    cells = scratch.save(texts.mapInArrow(
        _cells(length, read), f"{_KEYS}, anchor bigint, whole bigint, first int, last int, at int"), "cells")
    # Written, so that Spark can broadcast them or split the cells of a frequent anchor over many tasks.
    anchors = scratch.save(
        cells.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("equal")), "anchors")
    found = scratch.save(cells.join(anchors, "anchor").select(*KEYS, "first", "last", "at", "equal"), "found")
    scratch.drop("cells", "anchors")

    contested = (found.where("not equal").distinct().groupBy(KEYS)
                 .agg(F.collect_list(F.struct("first", "last", "at")).alias("cells")))
    blocks = scratch.save(
        texts.join(contested, KEYS).select(*KEYS, "text", "cells").mapInArrow(
            _blocks(length, read), f"{_KEYS}, core bigint, before binary, after binary, first int"), "blocks")
    parts = ["core", "before", "after"]
    # Equal blocks are merged first: a passage with many copies is then a few blocks, however frequent its core.
    distinct = scratch.save(blocks.groupBy(parts).agg(F.count("*").alias("times")), "distinct")
    frequent = scratch.save(distinct.groupBy("core").agg(F.sum("times").alias("n")).where(F.col("n") > CORE_BLOCKS).select("core"), "frequent")
    repeated = (distinct.join(frequent, "core", "left_anti").repartition("core").sortWithinPartitions("core")
                .mapInArrow(_judge, "core bigint, before binary, after binary, windows bigint"))
    if not frequent.isEmpty():
        repeated = repeated.union(_counted_windows(distinct.join(frequent, "core", "left_semi"), scratch))
    # A row of removed windows is a whole cell (no bits) or the marked windows from a block's first on.
    return (found.where("equal").select(*KEYS, "first", "last", F.lit(0).cast("bigint").alias("bits"))
            .union(blocks.join(repeated, parts).select(*KEYS, "first", F.col("first").alias("last"), "windows"))
            .groupBy(KEYS).agg(F.collect_set(F.struct("first", "last", "bits")).alias("windows")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    ``docs`` needs doc_id and text; other columns are ignored. Strings are
    compared as UTF-8 and as the texts came in, also within one text, and never
    across texts. Returns one row per row of ``docs``: doc_id, n_bytes, spans
    (start and end of each removed run, in bytes), kept (the remaining bytes)
    and kept_sha256. Null and short texts lose nothing; rows that repeat a long
    text lose all of it.
    """
    texts = docs.select(F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"), "doc_id", "text")
    return (texts.join(_repeats(texts.select(*KEYS, "text"), length), KEYS, "left")
            .select("doc_id", "text", _windows("windows"))
            .mapInArrow(_remover(length), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
                        "spans array<struct<start:bigint,end:bigint>>, kept binary, kept_sha256 string"))


def _word_codes(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of texts in which ``WORD_BYTES`` bytes, a hash, stand for each word."""
    for rows, data, offsets in T.text_slices(column):
        starts, ends, first = T.word_bounds(data, offsets)
        yield rows, T.RollingHash(data).ranges(starts, ends).view(np.uint8), first * WORD_BYTES


def _wide(words: int, length: int) -> Callable:
    """Keep the texts of which ``length`` bytes may hold fewer than ``words`` words."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.text_slices(batch.column(2)):
                starts, ends, first = T.word_bounds(data, offsets)
                # The longest stretch from just after one word's start to just before the end of a later word.
                left = np.insert(starts, first[:-1], offsets[:-1] - 1)
                right = np.insert(ends, first[1:], offsets[1:] + 1)
                own = first + np.arange(len(first))
                last = np.repeat(own[1:] - 1, np.diff(own))
                stretch = right[np.minimum(np.arange(len(left)) + words - 1, last)] - left - 2
                wide = np.maximum.reduceat(stretch, own[:-1]) >= length
                yield batch.slice(rows.start, rows.stop - rows.start).filter(pa.array(wide))
    return keep


def _cut(words: int, length: int) -> Callable:
    """Cut repeated runs of words and of bytes out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.text_slices(batch.column(0).field("text")):
                starts, _, first = T.word_bounds(data, offsets)
                # Only whole words count; the space after a word goes with it.
                word = _covered(batch.column(1), rows, first * WORD_BYTES, words * WORD_BYTES).reshape(-1, WORD_BYTES).all(axis=1)
                following = np.minimum(np.append(starts, len(data))[1:], np.repeat(offsets[1:], np.diff(first)))
                change = (np.bincount(starts[word], minlength=len(data) + 1)
                          - np.bincount(following[word], minlength=len(data) + 1))
                gone = (np.cumsum(change)[:-1] > 0) | _covered(batch.column(2), rows, offsets, length)
                # A character goes as a whole.
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                stays = (np.bincount(character, weights=gone) == 0)[character] if len(data) else ~gone
                rest = data[stays].tobytes()
                ends = np.concatenate([[0], np.cumsum(stays)])[offsets].tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array([rest[a:b].decode() for a, b in zip(ends[:-1], ends[1:])], pa.string())],
                    ["row", "rest"])
    return cut


def cut_passages(docs: DataFrame, words: int = 51, length: int = 400) -> DataFrame:
    """Cut every passage that repeats and has ``words`` words or ``length`` bytes.

    Words are compared by 64-bit hashes, whatever space lies between them, so a
    passage counts however short its words are. Strings of ``length`` bytes are
    searched besides where they may hold fewer words, as in scripts without
    spaces. Returns the rows of ``docs`` with the rest of their text.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    rows = docs.select(F.xxhash64(*docs.columns).alias("id_key"), F.xxhash64("text").alias("text_key"),
                       F.struct(*docs.columns).alias("row"))
    texts = rows.select(*KEYS, "row.text")
    # The windows are small and written first, so the tables that led to them are gone before whole rows are shuffled.
    with temporary_tables():
        by_words = scratch.save(_repeats(texts, words * WORD_BYTES, _word_codes), "words")
    with temporary_tables():
        wide = texts.mapInArrow(_wide(words, length), f"{_KEYS}, text string")
        by_bytes = scratch.save(_repeats(wide, length), "bytes")
    found = (rows.join(by_words.withColumnRenamed("windows", "words"), KEYS, "left")
             .join(by_bytes.withColumnRenamed("windows", "bytes"), KEYS, "left").select("row", _windows("words"), _windows("bytes")))
    rest = found.mapInArrow(_cut(words, length), f"row {found.schema['row'].dataType.simpleString()}, rest string")
    return rest.select(*(F.col("rest" if c == "text" else f"row.{c}").alias(c) for c in docs.columns))
