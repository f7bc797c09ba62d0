"""Winnowed anchors: where equal strings meet without comparing all strings.

A window of fixed length picks one short piece of its own content, the anchor:
the piece with the smallest hash.  Equal windows pick equal anchors, wherever
they start, so grouping by anchor brings all equal windows together.
Neighbouring windows mostly share their anchor; they form a run, which is the
row that is shuffled in place of its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.text import keyed, slices
from earlyalert.session import store

# One window start in a packed minimum: 40 bits of hash above 24 bits of position.
_PLACE = np.uint64((1 << 24) - 1)
_CHUNK = 1 << 23

RUNS = "array<struct<at:int,n:int,seed:bigint,content:bigint>>"
_RUN_FIELDS = [pa.field("at", pa.int32()), pa.field("n", pa.int32()), pa.field("seed", pa.int64()), pa.field("content", pa.int64())]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of pairs; the order counts."""
    z = a >> np.uint64(32)
    z ^= a
    z *= np.uint64(0xD6E8FEB86659FD93)
    z += b
    shifted = z >> np.uint64(29)
    z ^= shifted
    z *= np.uint64(0xBF58476D1CE4E5B9)
    np.right_shift(z, np.uint64(31), out=shifted)
    z ^= shifted
    return z


def rolling(hashes: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each of ``sizes``, the hash of every so many neighbours, from hashes of 1, 2, 4, ... neighbours."""
    out = [np.zeros(max(0, len(hashes) - size + 1), np.uint64) for size in sizes]
    offsets = [0] * len(sizes)
    level, width = hashes, 1
    while True:
        for i, size in enumerate(sizes):
            if size & width and len(out[i]):
                out[i] = mixed(out[i], level[offsets[i] : offsets[i] + len(out[i])])
                offsets[i] += width
        if 2 * width > min(max(sizes), len(hashes)):
            return out
        level, width = mixed(level[:-width], level[width:]), 2 * width


def runs(hashes: np.ndarray, window: int, piece: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: (at, n, seed, content), all windows covered once.

    ``seed`` is the hash of the anchor, ``content`` that of all that the run's
    windows hold.  A run has at most ``window - piece + 1`` windows, so its
    first and its last window cover it.
    """
    whole, pieces = rolling(hashes, window, piece)
    if not len(whole):
        return tuple(np.zeros(0, t) for t in (np.int32, np.int32, np.int64, np.int64))
    span = window - piece + 1
    anchor = np.empty(len(whole), np.int64)
    for first in range(0, len(whole), _CHUNK):
        n = min(_CHUNK, len(whole) - first)
        part = pieces[first : first + n + span - 1]
        low, width = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64), 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        rest = span - width
        anchor[first : first + n] = np.minimum(low[:n], low[rest : rest + n]) & _PLACE
        anchor[first : first + n] += first
    at = np.flatnonzero(np.diff(anchor, prepend=-1))
    n = np.diff(at, append=len(anchor))
    content = mixed(mixed(whole[at], whole[at + n - 1]), n.astype(np.uint64))
    return at.astype(np.int32), n.astype(np.int32), pieces[anchor[at]].view(np.int64), content.view(np.int64)


def identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(row, doc_id, text): ``row`` is a key that only rows with equal id and text share."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")
    ).select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def read_runs(
    rows: DataFrame, hashed: Callable[[str], tuple[int, str, np.ndarray]], window: int, piece: int
) -> DataFrame:
    """Store the runs of every text: (row, doc_id, units, sha256, runs).

    ``hashed`` turns a text into its number of units, the digest that it has
    when nothing is removed, and a hash for each unit.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            units, digests, found = [], [], []
            for text in part.column(2).to_pylist():
                n, digest, hashes = hashed(text)
                units.append(n)
                digests.append(digest)
                found.append(runs(hashes, window, piece))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            ends = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
            nested = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=_RUN_FIELDS))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(units, pa.int64()), pa.array(digests, pa.string()), nested],
                ["row", "doc_id", "units", "sha256", "runs"],
            )

    return store(rows.mapInArrow(run, f"row long, doc_id long, units long, sha256 string, runs {RUNS}"), "runs")


def with_text(places: DataFrame, rows: DataFrame) -> DataFrame:
    """Join a stored table with one line per ``row`` to the texts.

    The ids alone go to all executors first if they are few, so that only the
    texts in question are shuffled.
    """
    wanted = rows.join(keyed(places.select("row")), "row", "left_semi")
    return wanted.join(places.hint("merge"), "row")


def merged(spans: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as ascending disjoint starts and ends; touching spans become one."""
    bounds = np.array([(s["start"], s["end"]) for s in spans], np.int64).reshape(-1, 2)
    bounds = bounds[np.argsort(bounds[:, 0], kind="stable")]
    ends = np.maximum.accumulate(bounds[:, 1])
    new = np.ones(len(bounds), bool)
    new[1:] = bounds[1:, 0] > ends[:-1]
    firsts = np.flatnonzero(new)
    return bounds[firsts, 0], ends[np.append(firsts[1:], len(bounds)) - 1]


def without_spans(
    documents: DataFrame, rows: DataFrame, spans: DataFrame, cut: Callable[[str, np.ndarray, np.ndarray], str]
) -> DataFrame:
    """Outcome of every text: (doc_id, units, n_removed, n_spans, kept_sha256).

    ``spans`` holds rows of (row, spans), arrays of the units to remove from
    ``start`` to ``end``, in any order and overlap.  ``cut`` gives the
    digest of what is left of a text.  Texts without spans are not read again.
    """
    by_row = store(spans.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")), "spans")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            out = []
            for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                starts, ends = merged(found)
                out.append((int((ends - starts).sum()), len(starts), cut(text, starts, ends)))
            removed, number, digest = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(removed, pa.int64()), pa.array(number, pa.int64()), pa.array(digest)],
                ["row", "n_removed", "n_spans", "kept"],
            )

    changed = with_text(by_row, rows.select("row", "text")).select("row", "text", "spans")
    outcome = changed.mapInArrow(run, "row long, n_removed long, n_spans long, kept string").dropDuplicates(["row"])
    none = F.lit(0).cast("long")
    return documents.select("row", "doc_id", "units", "sha256").join(outcome, "row", "left").select(
        "doc_id", "units", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"),
    )
