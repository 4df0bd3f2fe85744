"""Sources mixed to target weights: the words taken, their shards and texts."""

import re
from collections import Counter, defaultdict

import numpy as np

from salesmart.llm.mixing import capped_targets, mix_sources, split_quotas, write_mix
from salesmart.session import scratch_path

SCHEMA = "doc_id bigint, text string, source string, size string, start int"


def corpus(spark):
    rng = np.random.default_rng(5)
    rows = [(k, "  " + " \t".join(f"w{k}.{j}é" for j in range(rng.integers(0, 60))), f"s{k % 4}", "x", 1) for k in range(300)]
    rows += [(900, None, "s1", "x", 1), (901, "", None, "x", 1), (902, "one two", None, "x", 1), (903, " \n", "wordless", "x", 1),
             (904, " ".join(f"v{j}" for j in range(30_000)), "s0", "x", 1), *[(905, "same row", "s2", "x", 1)] * 5]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_stop_at_the_cap():
    assert capped_targets(np.array([100, 100, 100]), np.array([3.0, 1, 2]), 1.5, 2).tolist() == [200, 250 / 3, 500 / 3]
    assert capped_targets(np.array([1, 0, 99]), np.array([3.0, 1, 2]), 1.5, 2).tolist() == [2, 0, 148]
    assert capped_targets(np.array([0, 0]), np.array([3.0, 1]), 1.5, 2).tolist() == [0, 0]


def test_quotas_add_up_and_shards_are_even():
    blocks = np.array([1000, 3, 0, 70])
    quotas = split_quotas(blocks, 7, 1)
    assert quotas.sum(axis=1).tolist() == blocks.tolist()
    assert np.ptp(quotas.sum(axis=0)) <= 1


def test_every_source_gives_its_target(spark):
    docs = corpus(spark)
    mixed = mix_sources(docs, (3, 1, 2), shards=5, block_words=40)
    rows = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "start", "size", "source_size", "target", "pieces"]
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    taken, sizes, blocks = defaultdict(int), defaultdict(int), defaultdict(set)
    for r in rows:
        assert r.start == 1, "a column of the table keeps its values"
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        words = sum(p.words for p in r.pieces)
        assert words <= 2 * r.size and all(p.words > 0 for p in r.pieces)
        taken[r.source] += words
        sizes[r.source] += r.size
        for p in r.pieces:
            blocks[r.source, p.block].add(p.shard)
    for r in rows:
        assert r.source_size == sizes[r.source] and taken[r.source] == round(r.target) <= 2 * r.source_size
    assert all(len(found) == 1 for found in blocks.values()), "a block lies in one shard"
    per_shard = Counter(shard for found in blocks.values() for shard in found)
    assert max(per_shard.values()) - min(per_shard.values()) <= 1
    again = mix_sources(docs.repartition(3).orderBy("text"), {None: 3, "s0": 3, "s1": 1, "s2": 2, "s3": 3, "wordless": 1} | {None: 2},
                        shards=5, block_words=40).collect()
    key = lambda found: sorted((r.doc_id, str(r.pieces)) for r in found)
    assert key(again) == key(rows), "neither the order of the rows nor the form of the weights matters"


def test_written_shards_hold_the_texts(spark):
    docs = corpus(spark)
    mixed = mix_sources(docs, [1], share=1.0, cap=1, shards=3, block_words=25)
    path = scratch_path(spark, "mix")
    write_mix(mixed, path)
    parts = defaultdict(list)
    for r in spark.read.parquet(path).collect():
        parts[r.doc_id].append((r.first_word, r.text))
    wanted = {r.doc_id: r for r in mixed.collect() if r.doc_id != 905}
    whole = 0
    for doc_id, r in wanted.items():
        text = "".join(t for _, t in sorted(parts[doc_id]))
        assert r.text is None or text in r.text or not text
        if sum(p.words for p in r.pieces) == r.size > 0:
            assert text == r.text
            whole += 1
    assert whole > 100


def test_empty_table(spark):
    assert mix_sources(corpus(spark).limit(0), [1, 2]).collect() == []
