"""Token counts with a cache, so that no text is ever encoded twice.

A count is stored under two digests: one of the normalised content, one of the
tokenizer.  Documents are joined to the stored counts by digest; only distinct
contents without a count are encoded, and their counts are appended to the
cache.  A new tokenizer version has another digest and so never meets old
counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.text import slices

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer's file and of the library version that reads it."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()


@cache
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def null_as_empty(text: Column) -> Column:
    """Normalisation that suits every tokenizer: nothing changes but null."""
    return F.coalesce(text, F.lit(""))


def _stored(docs: DataFrame, cache_path: str, tokenizer: str) -> DataFrame:
    """Counts that the cache holds for one tokenizer, one row for each content."""
    spark = docs.sparkSession
    try:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE_SCHEMA)
    return found.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 512,
    normalise: Callable[[Column], Column] = null_as_empty,
) -> DataFrame:
    """Tokens of every whole text: (doc_id, n_bytes, n_tokens, over_limit).

    Texts are encoded without added special tokens, truncation or padding;
    special strings inside them count as the tokenizer file says.  Null counts
    as empty.  Every input row gives one row.  ``normalise`` may map texts that
    are sure to have equal counts to one content.  ``cache_path`` is a folder
    that all executors share; it is made when missing, and runs that overlap
    can append to it, since equal contents have equal counts.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = tokenizer_digest(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a few megabytes, whatever the corpus

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for part in slices(batches, 64):
            encoded = tokenizer.encode_batch_fast(part.column(1).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * part.num_rows), part.column(0), pa.array(list(map(len, encoded)), pa.int64())],
                ["tokenizer", "digest", "n_tokens"],
            )

    content = normalise(F.col(text_column))
    contents = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("content"))
    misses = contents.join(_stored(docs, cache_path, version), "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.octet_length(F.coalesce(text_column, F.lit(""))).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    return rows.join(_stored(docs, cache_path, version), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
