import base64
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from salesmart.llm import fingerprints as I
from salesmart.llm.decontamination import best_match, leaked_items, plain
from salesmart.llm.html_text import main_blocks
from salesmart.llm.languages import fit_languages, identify_languages
from salesmart.llm.pieces import _skipped_bits, encode_documents
from salesmart.llm.quality import fit_quality, score_quality
from salesmart.llm.sharding import assign_shards
from salesmart.llm.token_ledger import TokenLedger

SCHEMA = "doc_id bigint, text string, lang string, score double, slot string"
LONG = "A sentence of the article, long enough to count as content."
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs[i] if langs else None, 1.0, "x") for i, t in enumerate(texts)], SCHEMA)


def jump(key, shards):
    """The published loop, in Python's integers."""
    key, at, following = key % 2**64, -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_follow_the_published_hash(spark, shards):
    ids = [0, 1, 2, -1, 2**63 - 1, -2**63, *range(100, 400), 5, 5, None]
    rows = assign_shards(spark.createDataFrame([(i, "é" if i else None) for i in ids], "doc_id bigint, text string"), shards).collect()
    assert len(rows) == len(ids)
    for r in rows:
        assert (r.shard, r.grown_shard) == (jump(r.doc_id or 0, shards), jump(r.doc_id or 0, shards + 1))
        assert (r.size, r.text_crc32) == ((18, zlib.crc32("é".encode())) if r.doc_id else (16, 0))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_fingerprints_tell_edits_from_others(spark):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(100_000)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(60)]
    texts += [texts[0], None, "", "?!", texts[1].rsplit(" ", 4)[0]]
    docs = table(spark, texts)
    known = I.lexicon(docs, (0.5, 9.0))
    marks = docs.select("doc_id", I.fingerprint(F.col("text"), known).alias("print"))
    pairs = marks.alias("a").crossJoin(marks.alias("b")).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), I.likeness(F.col("a.print"), F.col("b.print")).alias("near"))
    near = {(r.a, r.b): r.near for r in pairs.collect()}
    assert near[0, 60] == near[61, 62] == near[62, 63] == 1
    assert near[1, 64] > 0.5 and max(near[i, j] for i in range(60) for j in range(i)) < 0.5


def test_very_common_and_very_rare_terms_are_left_out(spark):
    docs = spark.range(1200).selectExpr(
        "concat('every', if(id % 60 = 0, ' some', ''), if(id = 7, ' once', '')) as text")
    words = I.lexicon(docs)
    slots = docs.select(*(I._slots(F.lit(term))[0].alias(term) for term in ("every", "some", "once"))).first().asDict()
    assert len(set(slots.values())) == 3
    assert [term for term, slot in slots.items() if words[slot // 64] >> slot % 64 & 1] == ["some"]


def test_next_row_wraps_around(spark):
    rows = [(i, f"t{i}") for i in (3, 9, 10, 500, 501, 7000)]
    got = I.with_next(spark.createDataFrame(rows, "doc_id bigint, text string"), ["text"]).orderBy("doc_id").collect()
    assert [r.next_text for r in got] == ["t9", "t10", "t500", "t501", "t7000", "t3"]
    assert I.with_next(spark.createDataFrame([], "doc_id bigint, text string"), ["text"]).count() == 0


def test_an_outlying_id_leaves_the_ranges_even(spark):
    ids = [*range(800), 9 * 10**18, *[None] * 80]
    docs = spark.createDataFrame([(i, f"t{k}") for k, i in enumerate(ids)], "doc_id bigint, text string")
    sizes = [r["count"] for r in docs.groupBy(I.id_ranges(docs, 8)).count().collect()]
    assert max(sizes) < 150 and sum(sizes) == len(ids)
    got = {r.text: r.next_text for r in I.with_next(docs, ["text"]).collect()}
    assert len(got) == len(set(got.values())) == len(ids)
    assert all(got[f"t{k}"] == f"t{k + 1}" for k in range(800))


def least_edits(item, text):
    """Edit distance of the item to the nearest part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_distance_matches_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(300):
        item, text = ("".join(rng.choice(list("abc"), rng.integers(1, n))) for n in (12, 40))
        assert best_match(item, text)[0] == least_edits(item, text)


def test_leaks_within_the_edit_budget(spark):
    rng = np.random.default_rng(3)
    item = " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(25))
    edited = item[:30] + "XX" + item[33:70] + item[74:]
    texts = [None, "", item.upper(), "before " + item.replace(" ", "\n ") + " after", "x " * 4000 + edited, item[:90], "clean text"]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in leaked_items(table(spark, texts), benchmark).collect()}
    assert set(got) == {(2, 7), (3, 7), (4, 7)}
    assert got[4, 7] == least_edits(plain(item), plain(edited)) > 0
    assert leaked_items(table(spark, texts), benchmark.limit(0)).count() == 0


def test_languages_and_mixtures(spark):
    rng = np.random.default_rng(4)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["krz", "sch", "wit"], "cc": ["ñe", "óu", "éi"]}
    def say(lang, n):
        return " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(n))
    langs = list(sounds) * 10
    model = fit_languages(table(spark, [say(x, 200) for x in langs], langs))
    texts = [say("aa", 60), say("bb", 60), say("cc", 5), say("aa", 300) + " " + say("bb", 100), None, "", "12 ?!", "a" * 200000]
    got = identify_languages(table(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:7]] == ["aa", "bb", "cc", "aa", "und", "und", "und"]
    assert set(got[3].shares) == {"aa", "bb"} and abs(got[3].score - 0.7) < 0.1
    assert fit_languages(table(spark, [])).languages == []


def test_all_languages_of_a_text_are_found(spark):
    rng = np.random.default_rng(6)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["krz", "sch", "wit"], "cc": ["ñe", "óu", "éi"], "dd": ["hu", "gy", "xa"],
              "ee": ["pfe", "qua", "dzo"]}
    def say(lang, n):
        return " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(n))
    model = fit_languages(table(spark, [say(x, 300) for x in sounds], list(sounds)))
    texts = [" ".join(say(x, 100) for x in list(sounds)[:n]) for n in (4, 5)]
    four, five = identify_languages(table(spark, texts), model).orderBy("doc_id").collect()
    assert set(four.shares) == {"aa", "bb", "cc", "dd"} and set(five.shares) == set(sounds)
    assert max(four.shares.values()) < 0.35 and abs(sum(four.shares.values()) - 1) < 1e-6


def test_quality_on_held_out_texts(spark):
    # Invented junk: every word ends in symbols, or one word repeats.
    rng = np.random.default_rng(5)
    def text(bad):
        words = ["".join(rng.choice(list("aeiounrst"), rng.integers(2, 9))) for _ in range(120)]
        return " ".join(words) if not bad else "### ".join(words) if rng.integers(2) else " ".join([words[0]] * 200)
    marks = [int(rng.integers(3) > 0) for _ in range(400)]
    rows = [(i, text(not m), m) for i, m in enumerate(marks)]
    labelled = spark.createDataFrame(rows[:300] + [(999, None, 1), (998, "no label", None)], "doc_id bigint, text string, quality int")
    labels = labelled.select("doc_id", "quality")
    model = fit_quality(labelled.drop("quality"), labels, epochs=6)
    got = score_quality(table(spark, [t for _, t, _ in rows[300:]] + [None, "", "x" * 300000]), model).orderBy("doc_id").collect()
    right = [(r.score >= 0.5) == bool(m) for r, m in zip(got, marks[300:])]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in got) and len(got) == 103
    untrained = fit_quality(labelled.drop("quality"), labels.limit(0))
    assert {r.score for r in score_quality(labelled, untrained).collect()} == {0.5}


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary file")
def test_pieces_restore_every_text(spark):
    texts = [None, "", " ", "  two  spaces\n\ttab ", "日本語😀 ok", "▁ itself", "ab" * 4000, "Plain words, plainly written. " * 30]
    library = sentencepiece.SentencePieceProcessor(model_file=VOCABULARY)
    exact = encode_documents(table(spark, texts), VOCABULARY, dropout=0.0).orderBy("doc_id").collect()
    assert all(r.lossless for r in exact)
    assert all(r.pieces == library.encode(t or "") for r, t in zip(exact, texts) if "▁" not in (t or ""))
    one, two, again = (encode_documents(table(spark, texts), VOCABULARY, seed=s, dropout=0.3).orderBy("doc_id").collect() for s in (1, 2, 1))
    assert all(r.lossless for r in one + two)
    assert one == again and one[7].pieces != two[7].pieces and one[7].n_pieces > exact[7].n_pieces


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary file")
def test_every_occurrence_is_cut_anew(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=VOCABULARY)
    for word in ("plain", "international"):
        rows = encode_documents(table(spark, [" ".join([word] * 500)] * 40), VOCABULARY, dropout=0.3).collect()
        ways, within = set(), []
        for r in rows:
            cuts, start = [], 0
            for k, name in enumerate(map(library.id_to_piece, r.pieces)):
                if name.startswith("▁") and k:
                    cuts.append(tuple(r.pieces[start:k]))
                    start = k
            ways |= set(cuts)
            within.append(len(set(cuts)))
        assert len(ways) > 8 and min(within) > 3 and all(r.lossless for r in rows)


def test_skipped_merges_have_the_given_chance():
    keys = np.arange(20_000, dtype=np.uint64)
    for chance in (0.0, 0.1, 0.5, 0.75, 1.0):
        bits = np.unpackbits(_skipped_bits(keys, chance).view(np.uint8)).mean()
        assert abs(bits - chance) < 0.003


def test_ledger_counts_each_batch_once(spark, tmp_path):
    # A made-up vocabulary of single bytes: a text has as many tokens as bytes.
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), str(ranks), "v1")
    state = "struct<text:string,source:string,lang:string>"
    def changes(*rows):
        return spark.createDataFrame(list(rows), f"before {state}, after {state}")
    assert ledger.totals().count() == 0
    load = changes((None, ("né", "s", "fr")), (None, ("abcd", "s", None)), (None, (None, None, "fr")))
    assert ledger.commit("load", load) and not ledger.commit("load", load)
    assert ledger.commit("edit", changes((("né", "s", "fr"), ("nées", "s", "fr")), (("abcd", "s", None), None)))
    got = {(r.source, r.lang): (r.documents, r.tokens, r.characters) for r in ledger.totals().collect()}
    assert got == {("s", "fr"): (1, 5, 4), (None, "fr"): (1, 0, 0)}


@pytest.mark.parametrize("html, text", [
    ("", ""), ("<p></p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a>Home</a></nav><article><h1>T</h1><p>One <b>b</b>old<br>line.<p>Two.</article><footer>f</footer>", "T One bold line. Two."),
    ("<body><div class='sidebar'>Links</div><main><p>" + "Long text. " * 9 + "</p><p>End</p></main><div id=comments>Nice</div></body>",
     "Long text. " * 9 + "End"),
    # Content in sibling elements, with and without marked articles.
    (f"<body><ul><li><a>x</a><li><a>y</a></ul><div><section><p>{LONG}</p><p>{LONG}</p></section><div><p>{LONG}</p></div></div></body>",
     f"{LONG} {LONG} {LONG}"),
    (f"<div><article><p>One. {LONG}</p></article><article><p>Two.</p></article></div><p>Imprint</p>", f"One. {LONG} Two."),
    # Wrappers of the whole page, with real boilerplate inside.
    (f"<div class='layout has-sidebar'><div class=related><article>Ad</article></div><article><p>{LONG}</p></article>"
     f"<div class=sidebar>Links</div></div>", LONG),
    (f"<form><div class='page with-menu'><p>{LONG}</p><div class=share>Share</div></div></form>", LONG),
    (f"<article><p>{LONG}</p></article><div id=comments><article>Nice</article></div>", LONG),
    (f"<div><p>{LONG}</p></div><div id=comments><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    ("<article><p>Text<script>var t='</p>';</script> goes on</p><form><input>Mail</form></article>", "Text goes on"),
    # Inside an article: its title, marked words and related work stay; adverts, comments and links to other pages go.
    (f"<header>Site</header><article><header><h1>Title</h1></header><p>{LONG} <span class=share>shared</span> word.</p>"
     f"<ul class=related-work><li>Work</ul><div class='ad-slot'>Buy</div><ul class=related-posts><li>Other</ul>"
     f"<section class=comment-list>Nice</section></article>", f"Title {LONG} shared word. Work"),
])
def test_main_text(html, text):
    assert " ".join(main_blocks(html)) == text


def test_languages_send_a_kept_text_to_python_once(spark):
    # Texts made up for the test.
    rows = [(1, "the cat and the dog", "en"), (2, "el perro y el gato", "es"), (3, None, None), (4, "the dog", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = identify_languages(docs, fit_languages(docs), keep=["text", "lang"])
    assert sorted(tuple(r)[:4] for r in found.collect()) == [(*r, p) for r, p in zip(rows, ("en", "es", "und", "en"))]
    sent = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines()[1:] if "text#" in line)
    assert sent.count("text#") == 1
