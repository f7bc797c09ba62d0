"""Long byte strings that occur more than once, found with suffix arrays.

A suffix array of a whole corpus fits nowhere.  Winnowed anchors cut the work
into parts that can be sorted on their own: all places of a repeated string
pick the same anchor (see :mod:`earlyalert.llm.anchors`), so the surroundings
of one anchor hold every repeat that belongs to it.  Anchors that occur once
have none and drop out.  The surroundings of the others are laid end to end,
many anchors at a time, and sorted; neighbours in the suffix array with a long
enough common prefix are repeats.

Equal surroundings are sorted once, with their number.  Anchors with more
distinct surroundings than one task should hold are split by the strings
themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.anchors import identified, read_runs, with_text, without_spans
from earlyalert.llm.suffix_array import common_prefix_reaches, suffix_array
from earlyalert.llm.text import slices
from earlyalert.session import store

_BYTE_HASHES = np.random.default_rng(7).integers(0, 2**63, 256).astype(np.uint64)
# Bytes sorted in one suffix array, unless one anchor needs more.
BATCH_BYTES = 1 << 20
# Distinct surroundings of one anchor that are sorted together.
CROWD = 50_000

MARKS = "seed long, content long, marks array<struct<first:int,last:int>>"


def _hashed(text: str) -> tuple[int, str, np.ndarray]:
    data = text.encode("utf-8", "surrogatepass")
    return len(data), hashlib.sha256(data).hexdigest(), _BYTE_HASHES[np.frombuffer(data, np.uint8)]


def _cut(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    data, digest, at = memoryview(text.encode("utf-8", "surrogatepass")), hashlib.sha256(), 0
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        digest.update(data[at:start])
        at = end
    digest.update(data[at:])
    return digest.hexdigest()


def _surroundings(length: int):
    """Bytes around the anchors in question; those of crowded anchors string by string."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            out = []
            for text, found in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                for f in found:
                    at, n = f["at"], f["n"]
                    pieces = [(0, n)] if not f["crowded"] else [(i, 1) for i in range(n)]
                    out += [(f["seed"], f["content"], i, f["copies"], f["crowded"], data[at + i : at + i + k + length - 1])
                            for i, k in pieces]
            columns = zip(*out, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                ["seed", "content", "offset", "copies", "crowded", "bytes"],
            )

    return run


def repeated_starts(pieces: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Offsets in each piece at which a string of ``length`` bytes starts that starts elsewhere too."""
    data = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data, length)
    piece = np.repeat(np.arange(len(sizes)), sizes)[order]
    inside = order - begins[piece] + length <= sizes[piece]  # no string runs on into the next piece
    order, piece = order[inside], piece[inside]
    equal = common_prefix_reaches(data, order[:-1], order[1:], length)
    repeated = copies[piece] > 1
    repeated[1:] |= equal
    repeated[:-1] |= equal
    starts = np.sort(order[repeated])
    return [found - begin for found, begin in zip(np.split(starts, np.searchsorted(starts, begins[1:])), begins, strict=True)]


def _sorted_batches(length: int):
    """Suffix arrays over the anchors of one partition, which come sorted by anchor."""

    def marks(seeds: list, contents: list, copies: list, pieces: list) -> pa.RecordBatch:
        out = []
        for seed, content, found in zip(seeds, contents, repeated_starts(pieces, np.array(copies), length), strict=True):
            if len(found):
                breaks = np.flatnonzero(np.diff(found) > 1)
                firsts, lasts = found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)]
                out.append((seed, content, [{"first": a, "last": b} for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)]))
        seeds, contents, found = zip(*out, strict=True) if out else ((), (), ())
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [pa.array(seeds, pa.int64()), pa.array(contents, pa.int64()), pa.array(found, kind)], ["seed", "content", "marks"]
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list, list] = ([], [], [], [])
        size = 0
        for part in slices(batches, 1024):
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if size >= BATCH_BYTES and row[0] != held[0][-1]:
                    yield marks(*held)
                    held, size = ([], [], [], []), 0
                for column, value in zip(held, row, strict=True):
                    column.append(value)
                size += len(row[3])
        if size:
            yield marks(*held)

    return run


def repeated_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200, piece: int = 50,
    crowd: int = CROWD,
) -> DataFrame:
    """Bytes left when repeats are removed: (doc_id, n_bytes, n_removed, n_spans, kept_sha256).

    A byte goes when a string of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another one.  Texts are UTF-8, and
    strings are judged on the input.  ``n_spans`` counts the maximal removed
    runs; ``kept_sha256`` is the digest of the remaining bytes.  Null counts as
    empty text.  Every input row gives one row; rows that repeat both id and
    text are each other's copies, so what is long enough in them goes.
    """
    rows = identified(docs, id_column, text_column)
    documents = read_runs(rows, _hashed, length, piece)
    places = documents.select("row", F.inline("runs"))
    shared = places.groupBy("seed").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    seeds = store(places.join(shared.select("seed"), "seed"), "seeds")

    contents = seeds.groupBy("seed", "content").agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"))
    crowds = contents.groupBy("seed").agg((F.count(F.lit(1)) > crowd).alias("crowded"))
    to_sort = store(
        contents.join(crowds, "seed").join(seeds, ["row", "seed", "content"])
        .groupBy("row", "seed", "content", "copies", "crowded").agg(F.min("at").alias("at"), F.first("n").alias("n"))
        .groupBy("row").agg(F.collect_list(F.struct("seed", "content", "copies", "crowded", "at", "n")).alias("found")),
        "to-sort",
    )
    pieces = store(
        with_text(to_sort, rows.select("row", "text")).dropDuplicates(["row"]).select("text", "found").mapInArrow(
            _surroundings(length), "seed long, content long, offset int, copies long, crowded boolean, bytes binary"
        ),
        "surroundings",
    )
    sort = _sorted_batches(length)
    by_anchor = (
        pieces.where("not crowded").select("seed", "content", "copies", "bytes")
        .repartition("seed").sortWithinPartitions("seed").mapInArrow(sort, MARKS).select("content", "marks")
    )
    # strings of crowded anchors: equal ones are counted first, and each is then a piece of its own
    strings = pieces.where("crowded").withColumn("string", F.xxhash64("bytes"))
    counted = strings.groupBy("string", "bytes").agg(F.sum("copies").alias("copies"))
    repeated = (
        counted.select(F.col("string").alias("seed"), F.col("string").alias("content"), "copies", "bytes")
        .repartition("seed").sortWithinPartitions("seed").mapInArrow(sort, MARKS).select(F.col("seed").alias("string"))
    )
    by_string = strings.join(repeated, "string", "left_semi").groupBy("content").agg(
        F.collect_list(F.struct(F.col("offset").alias("first"), F.col("offset").alias("last"))).alias("marks")
    )
    at = F.col("at")
    spans = seeds.join(by_anchor.unionByName(by_string), "content").select(
        "row",
        F.transform(
            "marks", lambda m: F.struct((at + m["first"]).alias("start"), (at + m["last"] + length).alias("end"))
        ).alias("spans"),
    )
    return without_spans(documents, rows, spans, _cut).select(
        "doc_id", F.col("units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256"
    )
