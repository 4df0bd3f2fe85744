"""Token counts kept up to date by signed changes.

Every committed batch adds one small table of differences to the ledger: tokens,
characters and documents gained or lost for each source, language and tokenizer
version. Totals are the sums over the committed batches, so no text is counted
twice when documents change. A batch is known by its name and counts once,
however often it is sent.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEYS = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "tokens", "characters"]
_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint, characters bigint"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ledger", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


class TokenLedger:
    """Additive token totals in a folder of the cluster's storage.

    ``rank_file`` is a byte-level vocabulary in rank format, and ``tokenizer``
    the version name that its counts carry.
    """

    def __init__(self, spark: SparkSession, folder: str, rank_file: str, tokenizer: str):
        self._spark, self._folder, self._tokenizer = spark, folder.rstrip("/"), tokenizer
        with open(rank_file, "rb") as file:
            self._ranks = file.read()
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self._folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> dict[str, str]:
        """Each committed batch and the folder with its differences."""
        path = self._path(f"{self._folder}/commits")
        if not self._files.exists(path):
            return {}
        names = [s.getPath().getName() for s in self._files.listStatus(path) if s.isDirectory()]
        return {name: f"{self._folder}/deltas/{self._files.listStatus(self._path(f'{self._folder}/commits/{name}'))[0].getPath().getName()}"
                for name in names}

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the changes of a batch, unless a batch of that name is in already.

        ``changes`` has one row for each changed document, with its earlier and
        its present state: before and after, structs of text, source and lang.
        A null before is an insert, a null after a delete, and both a revision.
        A null text counts as empty. Returns whether the batch was added.
        """
        if batch in self._commits():
            return False
        ranks = self._ranks

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            encoding = _encoding(ranks)
            for rows in batches:
                texts = rows["text"].fillna("")
                rows["tokens"] = [len(encoding.encode_ordinary(t)) for t in texts] * rows["sign"]
                rows["characters"] = texts.str.len() * rows["sign"]
                rows["documents"] = rows["sign"]
                # Sum within the batch, so that a large source sends few rows.
                yield rows.groupby(["source", "lang"], dropna=False, as_index=False)[MEASURES].sum()

        sides = F.array(F.struct(F.lit(-1).cast("bigint").alias("sign"), F.col("before").alias("state")),
                        F.struct(F.lit(1).cast("bigint").alias("sign"), F.col("after").alias("state")))
        deltas = (changes.select(F.explode(sides).alias("side")).where("side.state is not null")
                  .select("side.sign", "side.state.text", "side.state.source", "side.state.lang")
                  .mapInPandas(count, "source string, lang string, documents bigint, tokens bigint, characters bigint")
                  .groupBy("source", "lang").agg(*(F.sum(m).alias(m) for m in MEASURES))
                  .select("source", "lang", F.lit(self._tokenizer).alias("tokenizer"), *MEASURES))
        name = uuid.uuid4().hex
        deltas.write.parquet(f"{self._folder}/deltas/{name}")
        # A rename puts the mark in place at once, and fails if another run of the batch was first.
        self._files.mkdirs(self._path(f"{self._folder}/marks/{name}/{name}"))
        self._files.mkdirs(self._path(f"{self._folder}/commits"))
        target = self._path(f"{self._folder}/commits/{batch}")
        return not self._files.exists(target) and self._files.rename(self._path(f"{self._folder}/marks/{name}"), target)

    def totals(self) -> DataFrame:
        """Documents, tokens and characters for each source, language and tokenizer version."""
        paths = list(self._commits().values())
        deltas = self._spark.read.schema(_SCHEMA).parquet(*paths) if paths else self._spark.createDataFrame([], _SCHEMA)
        return (deltas.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES))
                .where(" or ".join(f"{m} <> 0" for m in MEASURES)))
