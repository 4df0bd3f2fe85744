"""Document quality by a byte-level convolutional network in numpy.

Bytes enter as a few yes-or-no features: letter case, digits, white space, kinds
of punctuation, non-ASCII, and whether the last few bytes repeat recent ones.
Learned filters slide over them. Their responses are averaged in overlapping
chunks that cover the whole document, the strongest chunk counts for each
filter, and a logistic layer combines the filters into one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import text_arrays as T

WIDTH = 8
STRIDE = 4
FILTERS = 12
#: Filter positions in half a chunk; chunks overlap by half.
HALF_CHUNK = 48
#: Distances at which a repeat of the last bytes is noticed.
LAGS = range(2, 33)
#: Most labelled documents that a fit uses, and most bytes of text among them.
FIT_DOCUMENTS = 3000
FIT_BYTES = 12_000_000

_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\v\f\r", b".,;:'\"-",
          b"!?", b"|/\\<>[]{}()=_~^`+@", b"#$%&*", bytes(range(128, 256))]
CHANNELS = len(_KINDS) + 1
#: A byte's code is its kind, from 1, plus this if it repeats; other bytes and padding are 0.
REPEAT_CODE = 16
_CODE = np.zeros(256, np.uint8)
for _k, _kind in enumerate(_KINDS):
    _CODE[list(_kind)] = _k + 1
_CODE_FEATURES = np.zeros((2 * REPEAT_CODE, CHANNELS), np.float32)
for _k in range(len(_KINDS)):
    _CODE_FEATURES[[_k + 1, _k + 1 + REPEAT_CODE], _k] = 1
_CODE_FEATURES[REPEAT_CODE:, -1] = 1


@dataclass
class QualityModel:
    """Filters (inputs x filters), their offsets, and the logistic layer."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float


def _repeats(data: np.ndarray) -> np.ndarray:
    """Whether the four bytes from each place on occurred a few bytes before."""
    repeated = np.zeros(len(data), bool)
    if len(data) >= 4:
        wide = data.astype(np.uint32)
        grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
        for lag in LAGS:
            if lag < len(grams):
                repeated[lag:len(grams)] |= grams[lag:] == grams[:-lag]
    return repeated


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One code for each byte's features, in strides, and each row's first filter position.

    Every row ends in at least a stride of padding, which has code 0.
    """
    size = np.diff(offsets)
    count = np.maximum(1, -(-size // STRIDE))
    first = np.concatenate([[0], np.cumsum(count)])
    codes = np.zeros((first[-1] + len(size)) * STRIDE, np.uint8)
    moved = (first[:-1] + np.arange(len(size))) * STRIDE - offsets[:-1]
    codes[np.arange(len(data)) + np.repeat(moved, size)] = _CODE[data] + _repeats(data) * np.uint8(REPEAT_CODE)
    return codes.reshape(-1, STRIDE), first


def _positions(first: np.ndarray) -> np.ndarray:
    """The stride at which each filter position starts; each row's padding is left out."""
    return np.arange(first[-1]) + np.repeat(np.arange(len(first) - 1), np.diff(first))


def _inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter inputs at every position, and each row's first position."""
    codes, first = _codes(data, offsets)
    at = _positions(first)
    return _CODE_FEATURES[np.hstack([codes[at], codes[at + 1]])].reshape(len(at), -1), first


def _responses(model: QualityModel, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Filter responses from tables over pairs of codes, which spares the inputs."""
    part = np.einsum("cf,wfk->wck", _CODE_FEATURES, model.filters.reshape(WIDTH, CHANNELS, FILTERS))
    pairs = (part[0::2, :, None] + part[1::2, None, :]).reshape(WIDTH // 2, -1, FILTERS)
    joined = codes[:, 0::2].astype(np.intp) * len(_CODE_FEATURES) + codes[:, 1::2]
    both = np.concatenate([pairs[:2], pairs[2:]], axis=2).astype(np.float32)
    sums = both[0].take(joined[:, 0], axis=0)
    sums += both[1].take(joined[:, 1], axis=0)
    out = sums[:-1, :FILTERS] + sums[1:, FILTERS:]
    out += model.offsets
    return np.maximum(out, 0, out=out)[_positions(first)]


def _pooled(responses: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunk means; each row's first chunk; each chunk's first and last position."""
    count = np.diff(first)
    halves = -(-count // HALF_CHUNK)
    chunks = np.maximum(1, halves - 1)
    row = np.repeat(np.arange(len(count)), chunks)
    first_chunk = np.concatenate([[0], np.cumsum(chunks)])
    start = first[row] + (np.arange(len(row)) - first_chunk[row]) * HALF_CHUNK
    stop = np.minimum(start + 2 * HALF_CHUNK, first[row + 1])
    # Half-chunk sums; a row's last chunk may be shorter.
    half_row = np.repeat(np.arange(len(count)), halves)
    first_half = np.cumsum(halves) - halves
    half_start = first[half_row] + (np.arange(len(half_row)) - first_half[half_row]) * HALF_CHUNK
    sums = np.vstack([np.add.reduceat(responses, half_start, axis=0), np.zeros((1, responses.shape[1]), responses.dtype)])
    one = first_half[row] + np.arange(len(row)) - first_chunk[row]
    other = np.where(halves[row] > 1, one + 1, len(half_row))
    return (sums[one] + sums[other]) / (stop - start)[:, None], first_chunk, start, stop


def _forward(model: QualityModel, responses: np.ndarray, first: np.ndarray):
    means, first_chunk, start, stop = _pooled(responses, first)
    strongest = np.maximum.reduceat(means, first_chunk[:-1], axis=0)
    score = 1 / (1 + np.exp(-np.clip(strongest @ model.weights + model.bias, -30, 30)))
    return means, first_chunk, start, stop, strongest, score


def fit_quality(docs: DataFrame, labels: DataFrame, epochs: int = 12) -> QualityModel:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1), on the driver.

    Uses the ``FIT_DOCUMENTS`` labelled documents whose ids hash lowest, up to
    ``FIT_BYTES`` of text; more labels don't make the fit larger. The ids are
    chosen first, so only the chosen texts are moved. Without any label, every
    text scores 0.5.
    """
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (labels.where("quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", "quality").orderBy(*by_hash).limit(FIT_DOCUMENTS))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(*by_hash, "text")
    texts, labels, total = [], [], 0
    for row in rows.toLocalIterator():
        text = row["text"].encode()
        if total + len(text) <= FIT_BYTES:
            texts.append(text)
            labels.append(float(row["quality"]))
            total += len(text)
    rng = np.random.default_rng(1)
    parts = [rng.normal(0, 0.2, (WIDTH * CHANNELS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
             rng.normal(0, 0.5, FILTERS), np.zeros(1)]
    if not texts:
        return QualityModel(*parts[:2], np.zeros(FILTERS), 0.0)
    labels = np.array(labels)
    moments = [(np.zeros_like(p, np.float64), np.zeros_like(p, np.float64)) for p in parts]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            data = np.frombuffer(b"".join(texts[i] for i in batch), np.uint8)
            inputs, first = _inputs(data, np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])]))
            model = QualityModel(*parts[:3], parts[3][0])
            responses = np.maximum(inputs @ model.filters + model.offsets, 0)
            means, first_chunk, start, stop, strongest, score = _forward(model, responses, first)
            error = (score - labels[batch]) / len(batch)
            back = error[:, None] * parts[2]
            # Only the strongest chunk of each filter passes the error on.
            row = np.repeat(np.arange(len(batch)), np.diff(first_chunk))
            hit = means == strongest[row]
            share = np.where(hit, back[row] / np.add.reduceat(hit, first_chunk[:-1], axis=0, dtype=float)[row], 0)
            share /= (stop - start)[:, None]
            change = np.zeros((len(responses) + 1, FILTERS))
            np.add.at(change, start, share)
            np.add.at(change, stop, -share)
            down = (np.cumsum(change, axis=0)[:-1] * (responses > 0)).astype(np.float32)
            slopes = [inputs.T @ down, down.sum(axis=0), strongest.T @ error + 1e-4 * parts[2], np.array([error.sum()])]
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            for k, slope in enumerate(slopes):
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                parts[k] = (parts[k] - rate * (mean / (1 - 0.9 ** step))
                            / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(parts[k].dtype)
    return QualityModel(*parts[:3], float(parts[3][0]))


def _scorer(model: QualityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.text_slices(batch.column(1), T.SLICE_BYTES):
                codes, first = _codes(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(_forward(model, _responses(model, codes, first), first)[-1])], ["doc_id", "score"])
    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The probability that each whole text of ``docs`` (doc_id, text) is of good quality.

    Returns doc_id and score. Null and empty texts get the score of a text
    without any feature. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scorer(model), f"doc_id {kind}, score double")
