"""Passages that repeat an earlier document, by seed and extend.

Documents meet on winnowed anchors, short word sequences that any shared
passage is bound to contain.  From such a seed the match is extended to both
sides up to the length threshold, in every way that keeps the seed inside.
Every extension remembers the earliest document that has it, so an occurrence
in a later document is a repeat.  Extensions that touch join up to the maximal
repeat, which is removed.

Documents are never paired: the earliest document of an extension is a
partially aggregated minimum, and equal surroundings of a seed are extended
once for all their copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.anchors import identified, read_runs, rolling, with_text, without_spans
from earlyalert.llm.text import slices
from earlyalert.session import store


def word_hashes(text: str) -> tuple[list[bytes], np.ndarray]:
    words = text.encode("utf-8", "surrogatepass").split()
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hashed(text: str) -> tuple[int, str, np.ndarray]:
    words, hashes = word_hashes(text)
    return len(words), hashlib.sha256(b" ".join(words)).hexdigest(), hashes


def _cut(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    words, kept, at = text.encode("utf-8", "surrogatepass").split(), [], 0
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        kept += words[at:start]
        at = end
    return hashlib.sha256(b" ".join(kept + words[at:])).hexdigest()


def _extensions(window: int):
    """Every extension of the seeds in question: one row for each window around a seed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            for text, found in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                whole = rolling(word_hashes(text)[1], window)[0].view(np.int64)
                sizes = np.array([f["n"] for f in found])
                offsets = np.concatenate([np.arange(n) for n in sizes])
                starts = np.repeat([f["at"] for f in found], sizes) + offsets
                content, first = (np.repeat(np.array([f[k] for f in found], np.int64), sizes) for k in ("content", "first"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole[starts]), pa.array(content), pa.array(offsets.astype(np.int32)), pa.array(first)],
                    ["extension", "content", "offset", "first"],
                )

    return run


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50, seed_words: int = 12
) -> DataFrame:
    """Words left when repeats are removed: (doc_id, n_words, n_removed, kept_sha256, n_spans).

    A word goes when a window of ``window`` words around it also starts in a
    document with a smaller id.  Words are runs of characters other than ASCII
    white space, compared as they are; windows are judged on the input.
    ``kept_sha256`` is the digest of the remaining words joined by one space.
    Null counts as empty text.  Every input row gives one row; rows that share
    an id are never repeats of each other.  Rows without an id repeat nothing
    and are repeated by nothing.
    """
    rows = identified(docs, id_column, text_column)
    documents = read_runs(rows, _hashed, window, seed_words)
    places = documents.where("doc_id is not null").select("row", "doc_id", F.inline("runs"))
    shared = places.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    seeds = store(places.join(shared.select("seed"), "seed").drop("seed"), "seeds")

    # equal surroundings of a seed are extended once, in the row with the smallest key
    contents = seeds.groupBy("content").agg(F.min("doc_id").alias("first"), F.min("row").alias("row"))
    to_extend = store(
        contents.join(seeds.select("row", "content", "at", "n"), ["row", "content"])
        .groupBy("row", "content").agg(F.min("at").alias("at"), F.first("n").alias("n"), F.first("first").alias("first"))
        .groupBy("row").agg(F.collect_list(F.struct("content", "at", "n", "first")).alias("found")),
        "to-extend",
    )
    extended = store(
        with_text(to_extend, rows.select("row", "text")).select("text", "found")
        .mapInArrow(_extensions(window), "extension long, content long, offset int, first long"),
        "extensions",
    )
    earliest = extended.groupBy("extension").agg(F.min("first").alias("earliest"))
    marks = (
        extended.join(earliest, "extension").groupBy("content")
        .agg(F.collect_list(F.struct("offset", "earliest")).alias("marks"))
    )
    span = lambda start, n: F.struct(start.alias("start"), (start + n + window - 1).alias("end"))
    at, repeat = F.col("at"), lambda m: m["earliest"] < F.col("doc_id")
    spans = seeds.join(marks, "content").where(F.exists("marks", repeat)).select(
        "row",
        F.when(F.forall("marks", repeat), F.array(span(at, F.col("n"))))
        .otherwise(F.transform(F.filter("marks", repeat), lambda m: span(at + m["offset"], F.lit(1)))).alias("spans"),
    )
    return without_spans(documents, rows, spans, _cut).select(
        "doc_id", F.col("units").alias("n_words"), "n_removed", "kept_sha256", "n_spans"
    )
