"""Preparation of a text corpus for training, in five stages.

Each stage takes the documents that the one before kept. It is written as a
Parquet table in the cluster's shared folder and read again, so a failure
restarts from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import leaked_items
from salesmart.llm.languages import UNDETERMINED, fit_languages, identify_languages
from salesmart.llm.near_duplicates import near_duplicate_components
from salesmart.llm.pieces import encode_documents
from salesmart.llm.repeats import cut_passages
from salesmart.llm.scratch import Scratch, temporary_tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _carried(docs: DataFrame, *columns: str) -> DataFrame:
    """The text, with other columns in place of the id, so that an operator hands them on."""
    return docs.select(F.struct(*columns).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language; fill in the language where none is given.

    If no document names its language, all that hold a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = identify_languages(docs, model, keep=COLUMNS[1:]).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies; of rows that share an id, the longest text.

    A document without an id is known by its text.
    """
    scratch = Scratch(spark, "near-copies")
    named = docs.withColumn("name", F.col("doc_id"))
    if not docs.where("doc_id is null").isEmpty():
        # 126 bits of hashes, above every id.
        named = docs.withColumn("name", F.expr("""coalesce(cast(doc_id as decimal(38, 0)),
            (cast(xxhash64(text) & 9223372036854775807 as decimal(19, 0)) + 1) * 9223372036854775808
            + cast(xxhash64(text, 1) & 9223372036854775807 as decimal(19, 0)))"""))
    groups = near_duplicate_components(named.select(F.col("name").alias("doc_id"), "text"))
    kept = scratch.save(groups.where("kept").groupBy(F.col("doc_id").alias("name")).agg(F.count("*").alias("n")), "kept")
    once = named.join(kept.where("n = 1"), "name", "left_semi").select(*COLUMNS)
    longest = F.max(F.struct(F.length("text").alias("size"), F.struct(*COLUMNS).alias("row"))).alias("longest")
    several = named.join(kept.where("n > 1"), "name", "left_semi").groupBy("name").agg(longest)
    return once.union(several.select("longest.row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that repeat; drop documents of which nothing is left."""
    rest = cut_passages(docs.select("doc_id", "text", "lang", "source")).where(F.col("text").rlike(r"\S"))
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    found = Scratch(spark, "leaks").save(leaks, "documents")
    return docs.join(found, "doc_id", "left_anti").select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in the folder that TOKENIZER_DIR names."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(_carried(docs, "doc_id", "lang", "source", "n_chars"), file).select(
        "doc_id.*", "pieces", "n_pieces", "lossless")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_near_copy),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        with temporary_tables():
            docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{k}")
        if k:
            scratch.drop(f"stage-{k - 1}")
    return docs
