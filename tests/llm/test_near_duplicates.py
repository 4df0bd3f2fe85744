import re

import numpy as np

from salesmart.llm.near_duplicates import near_duplicate_components

SCHEMA = "doc_id bigint, text string, key string, node int"


def by_force(texts, words, percent):
    """Set size and smallest reachable document of each text, from all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))})
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = min(component[i], component[j])
    return [(len(s), c) for s, c in zip(sets, component)]


def chain(seed, n, steps, edits):
    """Texts that each differ from the one before in a few words."""
    rng = np.random.default_rng(seed)
    words = [f"w{k}" for k in rng.integers(0, 10**6, n)]
    for _ in range(steps):
        yield " ".join(words)
        for k in rng.integers(0, n, edits):
            words[k] = f"v{rng.integers(0, 10**6)}"


def test_matches_all_pairs(spark):
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE  two\n", "one two three", "É é", "é é",
             *chain(1, 100, 12, 4), *chain(2, 300, 8, 25), *chain(3, 60, 10, 9), "x " * 5000, "x " * 3]
    rows = [(i, t, "k", 1) for i, t in enumerate(texts)]
    got = near_duplicate_components(spark.createDataFrame(rows, SCHEMA), words=2).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == by_force(texts, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f", None, None), (5, "q r s t u v", None, None), (7, "q r s t u v", None, None),
            (None, "a b c d e f", None, None)]
    got = near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (5, 5), (5, 5), (7, 5)]


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).collect() == []
