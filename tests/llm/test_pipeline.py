import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from salesmart.session import checkpoint_root, scratch_path
from salesmart.sources.files import child_dirs

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed, n, letters=4):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), letters)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def test_passages_of_over_50_words_are_cut(spark):
    long, short, unspaced = words(1, 51), words(2, 50), "".join(chr(0x4E00 + k) for k in range(140))
    texts = [f"{words(3, 30)} {long} {words(4, 30)}", f"{words(5, 9)}\n{long}", f"{words(6, 30)} {short} {words(7, 30)}",
             f"{short} {words(8, 30)}", words(9, 300), "é" + unspaced, unspaced + "ü", long, f"{words(10, 5)}  é\n"]
    got = {r.doc_id: r.text for r in P.cut_repeated_passages(spark, table(spark, enumerate(texts)), "").collect()}
    assert got == {0: f"{words(3, 30)} {words(4, 30)}", 1: f"{words(5, 9)}\n", 5: "é", 6: "ü",
                   **{k: texts[k] for k in (2, 3, 4, 8)}}


def test_one_row_of_each_near_copy_goes_on(spark):
    text, unnamed, both = words(11, 200), words(12, 200), words(13, 200)
    rows = [(1, text), (1, text), (2, text + " end"), (None, unnamed), (None, unnamed), (None, words(14, 200)),
            (3, both), (None, both), (4, words(15, 200)), (4, words(15, 150))]
    kept = P.keep_one_near_copy(spark, table(spark, rows), "")
    expected = sorted([(1, text), (3, both), (4, words(15, 200)), (None, unnamed), (None, words(14, 200))], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == expected
    rest = P.cut_repeated_passages(spark, kept, "")
    assert sorted(((r.doc_id, r.text) for r in rest.collect()), key=str) == expected


def test_texts_without_any_known_language_stay(spark):
    docs = table(spark, [(1, "some words"), (2, "12 ?!")]).withColumn("lang", F.lit(None).cast("string"))
    assert [r.doc_id for r in P.keep_known_languages(spark, docs, "").collect()] == [1]
    mixed = table(spark, [(k, words(20, 80)) for k in range(5)]).withColumn("lang", F.when(F.col("doc_id") > 0, F.col("lang")))
    assert [r.lang for r in P.keep_known_languages(spark, mixed, "").collect()] == ["en"] * 5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_all_stages_take_effect(spark):
    """A corpus made up for the test: one clean text, a copy, a shared passage, a benchmark item and a text without letters."""
    folder, shared, item = scratch_path(spark, "corpus"), words(31, 60), words(32, 40)
    texts = [words(30, 200), words(30, 200) + " end", f"{words(33, 90)} {shared}", f"{words(34, 90)} {shared}",
             f"{words(35, 50)} {item} {words(36, 50)}", "123 456", None]
    table(spark, [(k, t or "") for k, t in enumerate(texts)]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = {r.doc_id: r for r in P.run(spark, folder).collect()}
    assert set(rows) == {0, 2, 3} and all(r.lossless for r in rows.values())
    assert rows[2].n_chars < len(texts[2]) - len(shared) + 2


def test_tables_behind_the_passages_are_gone_before_texts_are_cut(spark):
    def searches():
        return {d for d in child_dirs(spark, checkpoint_root(spark)) if d.startswith("salesmart-repeats-")}

    before, shared = searches(), words(41, 60)
    docs = table(spark, [(k, f"{words(42 + k, 30)} {shared}") for k in range(2)])
    rest = P.cut_repeated_passages(spark, docs, "")
    assert searches() == before
    assert sorted(r.text for r in rest.collect()) == sorted(f"{words(42 + k, 30)} " for k in range(2))
