"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlyalert.session import store

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = re.compile(WORD)

# Document ids up to this many are sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def lower_ascii(text: str) -> bytes:
    """UTF-8 bytes of ``text`` with only A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of a few rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def keyed(ids: DataFrame) -> DataFrame:
    """Mark a table with one row per document id for broadcast if a count proves it small."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until the table has no such column."""
    while name.lower() in map(str.lower, table.columns):
        name += "_"
    return name


def with_row_key(docs: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, str]:
    """Add a whole number that identifies each row, and return its column's name.

    It is the id where ids are unique and never null.  Otherwise rows are numbered
    in the order of the table, which is written anew so that the numbers hold.
    """
    key = free_name(docs, "_row_key")
    ids = docs.groupBy(id_column).count().where(F.col(id_column).isNull() | (F.col("count") > 1))
    if ids.limit(1).count():
        return store(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key
    return docs.withColumn(key, F.col(id_column)), key


def without(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in the one-column table ``dropped``; all columns are kept."""
    gone = dropped.toDF("_dropped_id")
    return docs.join(keyed(gone), docs[id_column] == gone["_dropped_id"], "left_anti")
