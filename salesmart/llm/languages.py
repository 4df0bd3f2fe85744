"""Language identification of texts that may mix languages.

Byte trigrams, hashed into a fixed number of slots, are counted for each known
language. A text is read as segments, each written in one language. Expectation
maximisation estimates the share of every language from the segments'
likelihoods; a penalised likelihood then decides how many languages to keep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import text_arrays as T

SLOTS = 1 << 15
SEGMENT_BYTES = 48
STEPS = 12
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[48:58] = 48


def _grams(data: np.ndarray) -> np.ndarray:
    """The slot of the trigram that starts at each byte; the last two wrap to padding."""
    codes = np.concatenate([_LOWER[data], np.full(2, 32, np.uint32)])
    joined = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    """Known languages and, for each, the log probability of every trigram slot."""

    languages: list[str]
    logs: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, data, offsets in T.text_slices(batch.column(0)):
            names, codes = np.unique(batch.column(1)[rows].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            slots = _grams(data) + np.repeat(codes.ravel(), np.diff(offsets)) * SLOTS
            counts = np.bincount(slots, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
            for name, count in zip(names.tolist(), counts):
                totals[name] = totals.get(name, 0) + count
    for name, count in totals.items():
        slot = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot)), pa.array(slot.astype(np.int32)),
                                          pa.array(count[slot])], ["lang", "slot", "n"])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count trigrams in all rows of ``docs`` (text, lang) that have both.

    The driver receives at most ``SLOTS`` counts for each language.
    """
    counts = (docs.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(_count, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
              .toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), SLOTS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["slot"]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(likelihood: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text and the log likelihood of its segments."""
    n = np.diff(np.append(first, len(likelihood)))
    shares = np.full((len(first), likelihood.shape[1]), 1.0)
    shares *= likelihood.any(axis=0)
    shares /= shares.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        joint = likelihood * np.repeat(shares, n, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, first, axis=0) / n[:, None]
    fit = np.log(np.maximum((likelihood * np.repeat(shares, n, axis=0)).sum(axis=1), 1e-300))
    return shares, np.add.reduceat(fit, first)


def mixture(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages kept for each text, from segment log likelihoods.

    ``first`` has each text's first segment. Sets grow by falling share, and
    the one with the best likelihood less log(segments) per language stays.
    """
    n = np.diff(np.append(first, len(scores)))
    likelihood = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -200.0))
    shares, _ = _shares(likelihood, first)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(first), -np.inf), shares.copy()
    for size in range(1, scores.shape[1] + 1):
        # No likelihood exceeds 1, so a larger set can only win while its penalty alone is smaller.
        open_ = best < -size * np.log(n + 1.0)
        if not open_.any():
            break
        of, own = n[open_], likelihood[np.repeat(open_, n)]
        kept = np.where(rank[open_] < size, shares[open_] + 1e-12, 0)
        kept /= kept.sum(axis=1, keepdims=True)
        fit = np.log(np.maximum((own * np.repeat(kept, of, axis=0)).sum(axis=1), 1e-300))
        value = np.add.reduceat(fit, np.cumsum(of) - of) - size * np.log(of + 1.0)
        better = np.flatnonzero(open_)[value > best[open_]]
        chosen[better] = kept[value > best[open_]]
        best[open_] = np.maximum(best[open_], value)
    return chosen


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    found = np.diff(np.concatenate([[0], np.cumsum(letter)])[offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def _identifier(model: LanguageModel, keep: list[str]) -> Callable:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in T.text_slices(batch.column(1)):
                size = np.diff(offsets)
                lettered = _has_letter(data, offsets) & bool(model.languages)
                shares = np.zeros((len(size), max(1, len(model.languages))))
                texts = np.flatnonzero(lettered)
                if len(texts):
                    pieces = -(-size // SEGMENT_BYTES)
                    first = np.cumsum(pieces) - pieces
                    starts = (np.arange(pieces.sum()) - np.repeat(first, pieces)) * SEGMENT_BYTES + np.repeat(offsets[:-1], pieces)
                    grams = _grams(data)
                    scores = np.stack([np.add.reduceat(logs[grams], starts) for logs in model.logs], axis=1)
                    own = np.repeat(lettered, pieces)
                    of = pieces[texts]
                    shares[texts] = mixture(scores[own].astype(np.float64), np.cumsum(of) - of)
                top = shares.argmax(axis=1)
                names = np.array([*model.languages, UNDETERMINED], object)
                kept = [{model.languages[k]: float(s[k]) for k in np.flatnonzero(s > 1e-9)} if ok else {}
                        for s, ok in zip(shares, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c)[rows] for c in ("doc_id", *keep)], pa.array(names[np.where(lettered, top, -1)], pa.string()),
                     pa.array(np.clip(shares.max(axis=1), 0.0, 1.0)),
                     pa.array([list(k.items()) for k in kept], pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", *keep, "lang_pred", "score", "shares"])
    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] = []) -> DataFrame:
    """Estimate the languages of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, the columns ``keep``, lang_pred (the language with the largest share), score
    (that share) and shares (of each language kept). Null texts and texts
    without a letter are ``und`` with score 0, as is everything if the model
    knows no language. Other columns are ignored.
    """
    kept = docs.select("doc_id", *keep)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    # The text goes to Python once, also if it is kept.
    return docs.select("doc_id", "text", *[c for c in keep if c != "text"]).mapInArrow(
        _identifier(model, keep), f"{fields}, lang_pred string, score double, shares map<string,double>")
