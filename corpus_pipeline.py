"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the labels and benchmark tables.  It returns the documents to
go on with, all columns included.  :func:`run` writes every stage's result to
the shared checkpoint folder and reads it back, so a failed stage can start
again from the last one written.

Stages decide about rows, not ids: where ids repeat or are null, rows are told
apart by their place in the table.  A null text counts as empty.  Empty tables
stay empty, and further columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlyalert.llm.decontamination import benchmark_leaks
from earlyalert.llm.exact import exact_duplicates
from earlyalert.llm.jobs import toxicity_lexicon
from earlyalert.llm.mixing import mix
from earlyalert.llm.simhash import near_duplicate_groups
from earlyalert.llm.text import free_name, keyed, read_documents, with_row_key, without
from earlyalert.llm.toxicity import toxicity
from earlyalert.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half; without labels of both kinds none is toxic."""
    return docs.where(toxicity(docs["text"], toxicity_lexicon(spark, docs, data_dir)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id; the last row where ids repeat or are null."""
    rows, key = with_row_key(docs)
    groups = exact_duplicates(rows, id_column=key)
    return without(rows, store(groups.where(~F.col("kept")).select("doc_id"), "exact-dropped"), key).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each near-duplicate group, the document with the smallest id; the first row where ids repeat or are null."""
    rows, key = with_row_key(docs)
    groups = near_duplicate_groups(rows, id_column=key)
    return without(rows, store(groups.where("doc_id != component_id").select("doc_id"), "near-dropped"), key).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    rows, key = with_row_key(docs)
    leaks = benchmark_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_column=key)
    return without(rows, store(leaks.select("doc_id").distinct(), "leaks"), key).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, one row for each copy, numbered from 1 in a last column ``copy``.

    Where the documents have a column of that name, underscores are added to the new one's.
    """
    rows, key = with_row_key(docs)
    taken = store(
        mix(rows, id_column=key).where("taken > 0").select(F.col("doc_id").alias("_taken_id"), F.expr("int(taken / size)").alias("_copies")),
        "mix-taken",
    )
    repeated = rows.join(keyed(taken), rows[key] == taken["_taken_id"])
    copies = F.explode(F.sequence(F.lit(1), taken["_copies"])).alias(free_name(docs, "copy"))
    return repeated.select(*[rows[c] for c in docs.columns], copies)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
