"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``
(and, where named, ``labels.parquet`` or ``benchmark.parquet``), works on every
row and whole text, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlyalert.llm.byte_repeats import repeated_bytes as find_repeated_bytes
from earlyalert.llm.collocations import collocations as find_collocations
from earlyalert.llm.decontamination import benchmark_leaks
from earlyalert.llm.exact import exact_duplicates
from earlyalert.llm.hard_negatives import hard_negatives as find_hard_negatives
from earlyalert.llm.language_model import language_model_scores as score_texts
from earlyalert.llm.mixing import mix
from earlyalert.llm.passages import repeated_passages as find_repeated_passages
from earlyalert.llm.quality import judge, sample_rows
from earlyalert.llm.secrets import find_secrets
from earlyalert.llm.simhash import near_duplicate_groups
from earlyalert.llm.text import read_documents
from earlyalert.llm.token_counts import count_tokens
from earlyalert.llm.toxicity import Lexicon, learn_lexicon, sample_labels, toxicity
from earlyalert.session import scratch_path


def _part(parts: int) -> Column:
    """Stable split of the documents by their id, 0 to parts - 1."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary of 50,257 entries.

    The tokenizer file lies in ``tokenizer_dir``, by default the folder in the
    environment variable TOKENIZER_DIR.  Name a ``cache_path`` to keep the
    counts for later runs; without one, this run starts a cache of its own.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_documents(spark, data_dir), path, cache_path or scratch_path(spark, "token-counts"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return find_repeated_bytes(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words from earlier ones."""
    return find_repeated_passages(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one, and which copy stays."""
    return exact_duplicates(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; the document is the repository and its source the owner."""
    return find_secrets(read_documents(spark, data_dir))


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """Lexicon learnt from a sample of the labelled documents in four of five parts."""
    labels = sample_labels(spark.read.parquet(f"{data_dir}/labels.parquet").where(_part(5) != 0))
    return learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` ones gave no label to the lexicon."""
    docs = read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id", _part(5).eqNullSafe(0).alias("held_out"),
        toxicity(F.col("text"), toxicity_lexicon(spark, docs, data_dir)).alias("score"),
    )
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that leaked into documents, one row for each document and item."""
    return benchmark_leaks(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; ``held_out`` ones, one part of ten, taught the model nothing."""
    scores = score_texts(read_documents(spark, data_dir), ~_part(10).eqNullSafe(0))
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of every document."""
    return mix(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it falls in."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir)
    return judge(docs, sample_rows(docs)).drop("failed_rule")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language of the documents."""
    return find_collocations(read_documents(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one vector in fifty of the ``embeddings`` table.

    Components are compared in steps of 1/256.  Vectors whose id is divisible by
    7 take the next class, which stands for wrong labels.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    steps = F.transform("embedding", lambda x: F.when(finite(x), F.floor(x.cast("double") * 256).cast("double")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = rows.select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector"))
    return find_hard_negatives(table, F.col("id") % 50 == 0)
