"""Exact duplicates, found without shuffling the texts that have none.

1. Blocks of documents fingerprint their normalised texts.  Every block sends
   each owner (a range of fingerprints) its sorted distinct fingerprints as a
   Golomb code.
2. An owner compares the codes and answers every block with a bitmap: which of
   its fingerprints also lie in another block.
3. Documents so marked, and those whose fingerprint repeats within their block,
   are suspects.  Only their texts are shuffled, and grouped byte by byte.

A text with very many copies costs an owner one code entry per block, and the
grouping of suspects combines copies before the shuffle.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.llm import golomb
from earlyalert.llm.text import keyed, lower_ascii, slices
from earlyalert.session import store

FINGERPRINT_BITS = 48
BLOCK_ROWS = 50_000

_BLOCK = pa.schema([
    ("block", pa.string()), ("owner", pa.int32()), ("code", pa.binary()), ("local", pa.binary()),
    ("slots", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.binary())),
])


def normalised(text: Column) -> Column:
    """The compared form of a text: A-Z in lower case, null as empty."""
    return F.translate(
        F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def _block_rows(ids: list, digests: list[bytes], owners: int) -> pa.RecordBatch:
    """One row per owner: the code of its fingerprints, and the documents behind them."""
    prints = np.array([int.from_bytes(d[: FINGERPRINT_BITS // 8], "big") for d in digests], np.int64)
    span = -(-(1 << FINGERPRINT_BITS) // owners)
    order = np.argsort(prints, kind="stable")
    owner = prints[order] // span
    rows, name = [], uuid.uuid4().hex
    for part in np.split(order, np.flatnonzero(np.diff(owner)) + 1):
        own, slots, counts = np.unique(prints[part], return_inverse=True, return_counts=True)
        number = int(own[0] // span)
        rows.append((name, number, golomb.encode(own - number * span, FINGERPRINT_BITS),
                     np.packbits(counts > 1).tobytes(), slots.astype(np.int32),
                     [ids[i] for i in part], [digests[i] for i in part]))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(zip(*rows, strict=True), _BLOCK, strict=True)], schema=_BLOCK
    )


def _blocks(owners: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        digests: list[bytes] = []
        for part in slices(batches):
            ids += part.column(0).to_pylist()
            digests += [hashlib.sha256(lower_ascii(t or "")).digest() for t in part.column(1).to_pylist()]
            if len(ids) >= BLOCK_ROWS:
                yield _block_rows(ids, digests, owners)
                ids, digests = [], []
        if ids:
            yield _block_rows(ids, digests, owners)

    return run


def _answers(codes: pa.Table) -> pa.Table:
    """Bitmap for each block of one owner: fingerprints that another block has too."""
    sets = [golomb.decode(c) for c in codes["code"].to_pylist()]
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sets]
    return pa.table({"block": codes["block"], "owner": codes["owner"], "shared": pa.array(bitmaps, pa.binary())})


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of answered blocks with their digest and whether they are suspects."""
    for part in slices(batches, 64):
        for row in part.to_pylist():
            marks = np.unpackbits(np.frombuffer(row["local"], np.uint8)) | np.unpackbits(
                np.frombuffer(row["shared"], np.uint8)
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array([d.hex() for d in row["digests"]], pa.string()),
                 pa.array(marks[np.array(row["slots"], np.int64)] == 1)],
                ["doc_id", "text_sha256", "suspect"],
            )


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owners: int | None = None
) -> DataFrame:
    """Group of every row: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z only; a null text
    counts as empty.  The row with the largest id stays.  Every input row gives
    one row.  Rows that repeat both id and text count in ``group_size`` and
    share one answer.  A null id stays only where its whole group has none.
    ``owners`` is the number of fingerprint ranges, by default the session's
    number of shuffle partitions.
    """
    spark = docs.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    picked = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    blocks = store(
        picked.mapInArrow(
            _blocks(owners),
            "block string, owner int, code binary, local binary, slots array<int>, ids array<bigint>, "
            "digests array<binary>",
        ),
        "exact-blocks",
    )
    answers = (
        blocks.select("block", "owner", "code").groupBy("owner")
        .applyInArrow(_answers, "block string, owner int, shared binary")
    )
    rows = store(
        blocks.drop("code").join(answers, ["block", "owner"])
        .mapInArrow(_documents, "doc_id long, text_sha256 string, suspect boolean"),
        "exact-rows",
    )
    suspects = keyed(rows.where("suspect").select(F.col("doc_id").alias("suspect_id")).distinct())
    verified = (
        picked.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
        .groupBy(normalised(F.col("text")).alias("text"))
        .agg(F.max("doc_id").alias("group_id"), F.count(F.lit(1)).alias("copies"))
        .select(F.sha2("text", 256).alias("text_sha256"), "group_id", "copies")
        .where("copies > 1")
    )
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return rows.join(verified, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
