"""Search for benchmark items that leaked into documents, with a few edits.

An item of n characters may occur with up to ``errors * n`` insertions,
deletions and substitutions. Cut into one piece more than that, at least one
piece is unchanged (pigeonhole), so an exact search for all pieces finds every
place worth a look. Myers' bit-parallel distance then decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 2_000_000


def plain(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = ((((equal & up) + up) ^ up) | equal | down) & full
        right, left = down | ~(across | up) & full, up & across
        if right & top:
            distance += 1
        elif left & top:
            distance -= 1
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(across | right) & full, right & across
        if distance < best[0]:
            best = (distance, at)
    return best


def _searcher(items: list[tuple[object, str]], errors: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_at: dict[str, list[tuple[int, int]]] = {}
        budgets = [int(errors * len(text)) for _, text in items]
        for k, (_, text) in enumerate(items):
            for offset, piece in pieces(text, budgets[k]):
                found_at.setdefault(piece, []).append((k, offset))
        automaton = ahocorasick.Automaton()
        for piece, places in found_at.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        for batch in batches:
            rows, hits = [], []
            for row, raw in enumerate(batch.column(1)):
                text = plain(raw.as_py() or "")
                best: dict[int, tuple[int, int]] = {}
                seen: set[tuple[int, int]] = set()
                for end, (size, places) in automaton.iter(text):
                    for k, offset in places:
                        budget, length = budgets[k], len(items[k][1])
                        start = end + 1 - size - offset
                        if (k, start) in seen or k in best and best[k][0] == 0:
                            continue
                        seen.add((k, start))
                        low = max(0, start - budget)
                        distance, stop = best_match(items[k][1], text[low:start + length + budget])
                        if distance <= budget and distance < best.get(k, (length, 0))[0]:
                            best[k] = (distance, low + stop)
                for k, (distance, stop) in best.items():
                    rows.append(row)
                    hits.append((items[k][0], distance, stop))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([h[0] for h in hits], pa.int64()),
                 pa.array([h[1] for h in hits], pa.int32()), pa.array([h[2] for h in hits], pa.int32())],
                ["doc_id", "item_id", "distance", "match_end"])
    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if text := plain(row["text"]):
            block.append((row["item_id"], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame, errors: float = 0.08) -> DataFrame:
    """Every benchmark item (item_id, text) found in every document (doc_id, text).

    Returns doc_id, item_id, distance (fewest edits) and match_end (where that
    match ends in the lower-case text with single spaces). Upper case and white
    space don't count as edits. Null and blank texts match nothing. The
    benchmark is read in blocks of ``BLOCK_CHARS``, each searched in one pass
    over the documents. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id bigint, distance int, match_end int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        found = found.union(docs.select("doc_id", "text").mapInArrow(_searcher(block, errors), schema))
    return found
