"""Encoding with a SentencePiece merge vocabulary, with seeded merge dropout.

Characters are merged into pieces in the order of the vocabulary's scores. A
keyed hash skips a share of the candidate merges, so other seeds, and every
occurrence of a word, may cut it in different ways. Decoding restores the text
exactly. Without dropout the pieces are those that the vocabulary's own library
gives.

Many words are encoded at once: each step takes the best remaining candidate of
every word. Very long words go through an agenda one by one. Occurrences of a
short word share an encoding if the same of its possible merges are skipped.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm import text_arrays as T

#: How vocabularies write a space, and the code of that same character in a text, which no text can hold.
SPACE = 0x2581
LITERAL = 0xDFFF
#: Longest word, in characters, that is encoded together with others.
TOGETHER = 40
#: Longest word, in characters, whose possible merges have a bit each in 64.
SHORT = 7
#: The bit of the merge of start..middle with middle..end.
BITS = np.zeros((SHORT + 1,) * 3, np.uint64)
for _bit, (_start, _middle, _end) in enumerate(combinations(range(SHORT + 1), 3)):
    BITS[_start, _middle, _end] = _bit
_NEVER = np.int32(2**31 - 1)


class PieceModel:
    """A merge vocabulary: characters, merges in order of preference, and piece texts."""

    def __init__(self, data: bytes):
        library = SentencePieceProcessor(model_proto=data)
        self.size = n = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(n)]
        plain = {name: i for i, name in enumerate(names)
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        self.byte_ids = np.zeros(256, np.int64)
        texts = [name.replace("▁", " ").encode() if name in plain else b"" for name in names]
        for i in range(n):
            if library.is_byte(i):
                value = int(names[i][3:5], 16)
                self.byte_ids[value] = i
                texts[i] = bytes([value])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_start = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        # A character without a piece keeps a code of its own above all ids.
        self.characters = np.arange(0x110000, dtype=np.int64) + n
        joined = set()
        merges = []
        for name, i in plain.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
            else:
                joined.update(map(ord, name))
                for k in range(1, len(name)):
                    if name[:k] in plain and name[k:] in plain:
                        merges.append((plain[name[:k]] * n + plain[name[k:]], i))
        merges.sort()
        self.pairs, self.merged = np.array(merges, np.int64).T
        self.lookup = dict(merges)
        scores = np.array([library.get_score(i) for i in range(n)])
        self.rank = np.argsort(np.argsort(-scores, kind="stable"), kind="stable").astype(np.int32)
        self.joins = np.zeros(0x110000, bool)
        self.joins[list(joined)] = True
        # An open-addressed table finds a pair faster than a binary search.
        self.mask = (1 << 20) - 1
        self.table = np.full(self.mask + 1, -1, np.int64)
        self.values = np.zeros(self.mask + 1, np.int32)
        self.probes = 0
        left = np.arange(len(self.pairs))
        while len(left):
            place = self._place(self.pairs[left], self.probes)
            free = self.table[place] < 0
            self.table[place[free]] = self.pairs[left[free]]
            won = self.table[place] == self.pairs[left]
            self.values[place[won]] = self.merged[left[won]]
            left = left[~won]
            self.probes += 1

    def _place(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        return ((pairs * 0x9E3779B1 >> 11) + probe * 7919) & self.mask

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that two neighbouring pieces merge into, or -1."""
        pairs = np.where((left >= 0) & (left < self.size) & (right >= 0) & (right < self.size), left * self.size + right, -2)
        out = np.full(pairs.shape, -1, np.int64)
        open_ = np.flatnonzero(pairs >= 0)
        for probe in range(self.probes):
            place = self._place(pairs[open_], probe)
            held = self.table[place]
            hit = held == pairs[open_]
            out[open_[hit]] = self.values[place[hit]]
            open_ = open_[~hit & (held >= 0)]
            if not len(open_):
                break
        return out


def _skipped(key: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the keyed hash skips the merge of start..middle with middle..end."""
    place = (start << 42 | middle << 21 | end).astype(np.uint64)
    return (T.mix(key ^ place * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 < dropout


def _skipped_bits(key: np.ndarray, dropout: float) -> np.ndarray:
    """64 bits for each key, each set with a chance of ``dropout``."""
    share = round(dropout * 2**24)
    out = np.full(len(key), 2**64 - 1 if share >= 2**24 else 0, np.uint64)
    # From the last binary digit on, "or" with a random bit halves the chance and adds a half; "and" halves it.
    for digit in range(24 if 0 < share < 2**24 else 0):
        if share >> digit & 1:
            out |= T.mix(key + np.uint64((digit + 1) * T.BASE % 2**64))
        elif share & ((1 << digit) - 1):
            out &= T.mix(key + np.uint64((digit + 1) * T.BASE % 2**64))
    return out


def _possible_bits(model: PieceModel, words: np.ndarray) -> np.ndarray:
    """The bits of all merges that may come up in each short word, one per row, padded with -1."""
    width = words.shape[1]
    out = np.zeros(len(words), np.uint64)
    parts = {(k, k + 1): words[:, k] for k in range(width)}
    for size in range(2, width + 1):
        for start in range(width - size + 1):
            end = start + size
            whole = np.full(len(words), -1, np.int64)
            for middle in range(start + 1, end):
                into = model.merge(parts[start, middle], parts[middle, end])
                out |= (into >= 0).astype(np.uint64) << BITS[start, middle, end]
                whole = np.maximum(whole, into)
            parts[start, end] = whole
    return out


def encode_word(model: PieceModel, codes: list[int], key: int, dropout: float) -> list[int]:
    """Merge one word with an agenda of candidates."""
    n = len(codes)
    symbols, ends, before = list(codes), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(start: int) -> None:
        middle = ends[start] if start >= 0 else n
        if middle < n and symbols[start] < model.size and symbols[middle] < model.size:
            into = model.lookup.get(symbols[start] * model.size + symbols[middle])
            if into is not None and not (dropout and _skipped(
                    np.array([key], np.uint64), np.array([start]), np.array([middle]), np.array([ends[middle]]), dropout)[0]):
                heapq.heappush(agenda, (int(model.rank[into]), start, middle, ends[middle], into))

    for start in range(n - 1):
        propose(start)
    while agenda:
        _, start, middle, end, into = heapq.heappop(agenda)
        if symbols[start] < 0 or ends[start] != middle or symbols[middle] < 0 or ends[middle] != end:
            continue
        symbols[start], symbols[middle], ends[start] = into, -1, end
        if end < n:
            before[end] = start
        propose(before[start])
        propose(start)
    return [s for s in symbols if s >= 0]


def _encode_together(model: PieceModel, symbols: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
    """Merge many words, one per row, padded with -1; gives rows of ids padded with -1.

    ``keys`` has the skipped merges' bits if no word is longer than ``SHORT``.
    """
    n, width = symbols.shape
    short = width <= SHORT
    starts = np.tile(np.arange(width + 1), (n, 1))
    out = np.full((n, width), -1, np.int64)
    rows = np.arange(n)
    length = (symbols >= 0).sum(axis=1)

    def ranks(left, right, key, start, middle, end):
        into = model.merge(left, right)
        rank = np.where(into >= 0, model.rank[into], _NEVER)
        if dropout:
            rank[(key >> BITS[start, middle, end] & np.uint64(1)) > 0 if short
                 else _skipped(key, start, middle, end, dropout)] = _NEVER
        return rank

    if width > 1:
        best = ranks(symbols[:, :-1].ravel(), symbols[:, 1:].ravel(), np.repeat(keys, width - 1),
                     starts[:, :-2].ravel(), starts[:, 1:-1].ravel(), starts[:, 2:].ravel()).reshape(n, width - 1)
    else:
        best = np.full((n, 1), _NEVER)
    while len(rows):
        at = best.argmin(axis=1)
        own = np.arange(len(rows))
        open_ = best[own, at] < _NEVER
        if not open_.all():
            out[rows[~open_], :symbols.shape[1]] = symbols[~open_]
            rows, symbols, starts, best, keys, at, length = (
                x[open_] for x in (rows, symbols, starts, best, keys, at, length))
            if not len(rows):
                break
            own = np.arange(len(rows))
        into = model.merge(symbols[own, at], symbols[own, at + 1])
        # Close the gap that the merge leaves.
        column = np.arange(symbols.shape[1] - 1)
        later = column + (column > at[:, None])
        symbols = np.take_along_axis(symbols, later, axis=1)
        symbols[own, at] = into
        column = np.arange(starts.shape[1] - 1)
        starts = np.take_along_axis(starts, column + (column > at[:, None]), axis=1)
        if symbols.shape[1] == 1:
            out[rows, 0] = symbols[:, 0]
            break
        column = np.arange(best.shape[1] - 1)
        best = np.take_along_axis(best, column + (column >= at[:, None]), axis=1)
        length = length - 1
        for left in (at - 1, at):
            some = np.flatnonzero((left >= 0) & (left < length - 1))
            k = left[some]
            best[some, k] = ranks(symbols[some, k], symbols[some, k + 1], keys[some],
                                  starts[some, k], starts[some, k + 1], starts[some, k + 2])
        past = np.flatnonzero(at >= length - 1)
        past = past[at[past] < best.shape[1]]
        best[past, at[past]] = _NEVER
    return out


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes of runs that begin at ``starts`` with ``counts`` members."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def encode(model: PieceModel, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray,
           dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every row of a flat text array, and the rows' offsets in them."""
    # Each row that has text starts with a space of its own, as the vocabulary expects.
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    filled = np.flatnonzero(np.diff(leads))
    codes = np.insert(codes, leads[filled], 32)
    literal = codes == SPACE  # a character of the text that must not turn into a space
    codes[codes == 32] = SPACE
    codes[literal] = LITERAL
    row_start = leads + np.concatenate([[0], np.cumsum(np.diff(leads) > 0)])
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    # No piece joins other text to a space after it, nor holds a character outside ``joins``.
    cut = np.ones(len(codes), bool)
    joins = model.joins[codes]
    cut[1:] = (codes[1:] == SPACE) & (codes[:-1] != SPACE) | ~joins[1:] | ~joins[:-1]
    cut[row_start[:-1][filled]] = True
    first = np.flatnonzero(cut)
    count = np.diff(np.append(first, len(codes)))
    row = np.searchsorted(row_start, first, side="right") - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        T.mix(codes.astype(np.uint64)) * T.powers(T.BASE, len(codes)))])
    key = T.mix((sums[first + count] - sums[first]) * T.powers(T.INVERSE, len(codes) + 1)[first])
    symbols = model.characters[codes]

    def table(place: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
        at = np.minimum(place[:, None] + np.arange(width), len(symbols) - 1)
        return np.where(np.arange(width) < length[:, None], symbols[at], -1)

    draws = np.zeros(len(key), np.uint64)
    if dropout:
        draws = T.mix(seeds[row] + T.mix((first - row_start[row] + 1).astype(np.uint64)))
        draws[count == 1] = 0
        short = np.flatnonzero((count > 1) & (count <= SHORT))
        _, one, which = np.unique(key[short], return_index=True, return_inverse=True)
        possible = _possible_bits(model, table(first[short[one]], count[short[one]], SHORT))
        draws[short] = _skipped_bits(draws[short], dropout) & possible[which.ravel()]
        key = T.mix(key + T.mix(draws))
    _, one, which = np.unique(key, return_index=True, return_inverse=True)
    found: list[np.ndarray] = []
    order: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    length = count[one]
    for low, high in ((1, 1), (2, 4), (5, 7), (8, 10), (11, 14), (15, 20), (21, TOGETHER)):
        own = np.flatnonzero((length >= low) & (length <= high))
        if len(own):
            ids = _encode_together(model, table(first[one[own]], length[own], high), draws[one[own]], dropout)
            found.append(ids[ids >= 0])
            sizes.append((ids >= 0).sum(axis=1))
            order.append(own)
    for k in np.flatnonzero(length > TOGETHER):
        at = first[one[k]]
        ids = encode_word(model, symbols[at:at + length[k]].tolist(), int(draws[one[k]]), dropout)
        found.append(np.array(ids))
        sizes.append(np.array([len(ids)]))
        order.append(np.array([k]))
    flat, size, own = np.concatenate(found), np.concatenate(sizes), np.concatenate(order)
    start = np.empty(len(own), np.int64)
    start[own] = np.cumsum(size) - size
    by_word = np.empty(len(own), np.int64)
    by_word[own] = size
    which = which.ravel()
    ids = flat[_spread(start[which], by_word[which])]
    per_row = np.bincount(row, weights=by_word[which], minlength=len(offsets) - 1).astype(np.int64)
    # Characters without a piece become the pieces of their bytes.
    other = np.flatnonzero(ids >= model.size)
    if len(other):
        of_row = np.searchsorted(np.cumsum(per_row), other, side="right")
        characters, kind = np.unique(ids[other], return_inverse=True)
        characters[characters == model.size + LITERAL] = model.size + SPACE
        texts = [chr(c - model.size).encode() for c in characters.tolist()]
        width = np.array([len(t) for t in texts])
        flat_bytes = np.frombuffer(b"".join(texts), np.uint8)
        repeat = np.ones(len(ids), np.int64)
        repeat[other] = width[kind]
        per_row += np.bincount(of_row, weights=width[kind] - 1, minlength=len(per_row)).astype(np.int64)
        goal = np.cumsum(repeat) - repeat
        ids = np.repeat(ids, repeat)
        ids[_spread(goal[other], width[kind])] = model.byte_ids[
            flat_bytes[_spread((np.cumsum(width) - width)[kind], width[kind])]]
    return ids, np.concatenate([[0], np.cumsum(per_row)])


def decode(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of every row of piece ids, as one flat byte array with offsets."""
    size = model.text_start[ids + 1] - model.text_start[ids]
    text = model.text[_spread(model.text_start[ids], size)]
    ends = np.concatenate([[0], np.cumsum(size)])[offsets]
    keep = np.ones(len(text), bool)
    keep[ends[:-1][np.diff(ends) > 0]] = False
    return text[keep], np.concatenate([[0], np.cumsum(keep)])[ends]


@lru_cache(maxsize=2)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def _encoder(data: bytes, seed: int, dropout: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(data)
        for batch in batches:
            for rows, text, offsets in T.text_slices(batch.column(1)):
                seeds = T.mix(batch.column(2)[rows].to_numpy().view(np.uint64) + T.mix(np.array([seed + 1]).astype(np.uint64)))
                ids, first = encode(model, text, offsets, seeds, dropout)
                back, ends = decode(model, ids, first)
                # Equal bytes at equal offsets; a difference marks the rows from there on.
                same = np.diff(ends) == np.diff(offsets)
                if not (same.all() and np.array_equal(back, text)):
                    same = np.array([np.array_equal(back[a:b], text[c:d]) for a, b, c, d in zip(
                        ends[:-1], ends[1:], offsets[:-1], offsets[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32))),
                     pa.array(np.diff(first)), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"])
    return run


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) with the vocabulary in ``model_file``.

    Returns doc_id, pieces (ids), n_pieces and lossless (whether decoding gave
    the text back). Null and empty texts have no pieces. The file is read where
    this function is called and travels with the job. The same seed and id give
    the same pieces. Other columns are ignored.
    """
    with open(model_file, "rb") as file:
        data = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_key")).mapInArrow(
        _encoder(data, seed, dropout), f"doc_id {kind}, pieces array<int>, n_pieces bigint, lossless boolean")
