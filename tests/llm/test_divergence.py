"""Vocabulary distances against a direct count in Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import divergence as D

from ..conftest import data_dir

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    counts, found, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").encode().translate(LOWER))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        found[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = {t for t, n in found[lang].items() if n >= least}
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        q, p = shares(whole), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(distance(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources - {s})
            terms = sorted((-distance(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


def result(docs, *args):
    rows = [tuple(r) for r in D.source_divergence(docs, *args).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(D, "SLICE_BYTES", 50)
    rng = np.random.default_rng(3)
    words = ["Été", "der", "THE", "the", "x1y", "naïve", "ß", "日本", "a-b", " z", *[f"w{chr(97 + k)}" for k in range(20)]]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 40))), str(rng.choice(["en", "de"])), f"s{rng.integers(0, 4)}")
            for _ in range(120)]
    rows += [(None, "en", "s0"), ("", None, None), ("the the", "fr", "lonely"), ("12 !", "en", "wordless"),
             ("the " * 5000, "en", "long"), *[("copy of der", "de", "s1")] * 9]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    assert result(docs, 10, 3) == expected(rows, 10, 3)
    assert result(docs.limit(0)) == set()


def test_equals_a_direct_count_on_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert result(docs) == expected(rows, 10, 10)


def test_counts_of_any_size_stay_exact(spark):
    row = spark.range(1).selectExpr("9000000000000 as n", "9999999999999 as total", "7 as terms")
    assert row.select(D._share("n", "total", "terms")).first()[0] == 1 + 10**9 * (9 * 10**12 + 2) // (10**13 - 1 + 14)
