"""Each operator applied to the whole tables of a folder, with production settings.

Every function takes a SparkSession and the folder that holds the tables.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import fingerprints as I
from salesmart.llm.decontamination import leaked_items
from salesmart.llm.divergence import source_divergence as divergence
from salesmart.llm.html_text import extract_main_text
from salesmart.llm.languages import fit_languages, identify_languages
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_duplicates import near_duplicate_components
from salesmart.llm.pieces import encode_documents
from salesmart.llm.quality import fit_quality, score_quality
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.sharding import assign_shards

SHARDS = 40
GOOD_QUALITY = 0.3
#: Weights of the sources in a mix, in the order of their names and repeating, and the mix's size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed share of documents, by id, that training never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40, and its shard if one more is appended."""
    return assign_shards(_table(spark, folder, "documents"), SHARDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    held_out = _fold(5) == 0
    model = fit_quality(documents, labels.where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the strings of 400 bytes that repeat in the corpus.

    ``text`` is what remains; a character that a cut divides is replaced.
    """
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, on two-word shingles."""
    return near_duplicate_components(_table(spark, folder, "documents"), words=2)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose last quarter is the next document's start."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = I.lexicon(documents)
    marked = I.with_next(documents.withColumn("print", I.fingerprint(F.col("text"), words)), ["text", "print"])
    size, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    return (marked.select("doc_id", size.cast("bigint").alias("n_chars"), edited.alias("edited"), "print", "next_print")
            .withColumn("edited_print", I.fingerprint(F.col("edited"), words))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    F.array_join("print", "").alias("fingerprint"), F.array_join("edited_print", "").alias("edited_fingerprint"),
                    I.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                    I.likeness(F.col("print"), F.col("next_print")).alias("near_next")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learned from three quarters of the documents."""
    documents = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, with one merge in ten skipped."""
    return encode_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, up to small edits."""
    return leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart."""
    return divergence(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of half again the corpus takes, none more than twice."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS, MIX_SHARE, shards=SHARDS)
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, piece: n + piece["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
