import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import repeats
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.suffix_array import suffix_array

SCHEMA = "doc_id bigint, text string, kept string, id_key int"
LENGTH = 60


def by_force(texts, length):
    """(n_bytes, removed runs, hash of the rest) of each text, from every window."""
    texts = [(t or "").encode() for t in texts]
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        rest = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        out.append((len(t), runs, hashlib.sha256(rest).hexdigest()))
    return out


def words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioulé"), rng.integers(1, 6))) for _ in range(n))


def test_matches_every_window(spark):
    shared, other = words(1, 60), words(2, 25)
    texts = [None, "", "a" * 59, "a" * 300, shared, shared, words(3, 30) + shared + words(4, 9),
             shared[40:] + other + words(5, 40), other + "x" + other, words(6, 2000), "ab" * 100, "né " * 70,
             shared[:100] + "!" + shared[101:], *(words(7, 20) + str(k) + words(8, 20) for k in range(40))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), LENGTH).orderBy("doc_id").collect()
    assert [(r.n_bytes, len(r.spans), r.kept_sha256) for r in got] == by_force(texts, LENGTH)
    for r, t in zip(got, texts):
        gone = b"".join((t or "").encode()[s.start:s.end] for s in r.spans)
        assert len(gone) + len(r.kept) == r.n_bytes


def test_frequent_passage_stays_out_of_the_suffix_arrays(spark, monkeypatch):
    # The passage's surroundings differ from text to text, some by a few bytes only.
    shared = words(20, 40)
    texts = [words(k % 7, 9)[:30 + k % 3] + shared + words(k % 5 + 30, 9) for k in range(60)] + [words(50, 60), words(50, 60)[9:]]
    sizes = spark.sparkContext.accumulator(0)
    judge = repeats._judge

    def counting(batches):
        for batch in batches:
            sizes.add(batch.num_rows)
            yield from judge(iter([batch]))

    monkeypatch.setattr(repeats, "_judge", counting)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = {}
    for limit in (10, 1000):
        monkeypatch.setattr(repeats, "CORE_BLOCKS", limit)
        before = sizes.value
        got = remove_repeats(spark.createDataFrame(rows, SCHEMA), LENGTH).orderBy("doc_id").collect()
        found[limit] = sizes.value - before
        assert [(r.n_bytes, len(r.spans), r.kept_sha256) for r in got] == by_force(texts, LENGTH)
    assert found[10] < found[1000] / 2


def test_repeated_rows_and_null_ids(spark):
    text = words(9, 50)
    rows = [(1, text, None, None), (1, text, None, None), (None, words(10, 50), None, None)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), LENGTH).collect()
    assert sorted(len(r.kept) for r in got)[:2] == [0, 0]
    assert sum(len(r.kept) for r in got) == len(words(10, 50).encode())


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA), LENGTH).collect() == []


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_sorts_suffixes(letters):
    rng = np.random.default_rng(letters)
    for n in range(60):
        symbols = rng.integers(0, letters, n)
        assert suffix_array(symbols).tolist() == sorted(range(n), key=lambda i: symbols[i:].tolist())
