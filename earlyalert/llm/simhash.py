"""Near-duplicate groups from SimHash fingerprints.

Every text gets a 64-bit fingerprint from its word shingles.  Two fingerprints
are linked when few bits differ.  With at most ``d`` differing bits, at least
``8 - d`` of the eight bytes agree at their positions, which gives the index:
a posting list for every choice of ``8 - d`` byte positions and their values.
Inside a posting list the shared positional bytes of a pair are tallied, pairs
below the guaranteed count are impossible, and the exact bit distance decides.

Only distinct fingerprints enter the index, and a posting list yields a
spanning forest of its links rather than all pairs: groups of thousands of
copies cost a row each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.text import lower_ascii, slices
from earlyalert.operators.components import connected_components
from earlyalert.session import store

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text: a bit is set when over half the shingle hashes have it."""
    words = lower_ascii(text or "").split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    view, digest = memoryview(line), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(view[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist(), strict=True)),
        np.uint64,
        len(starts),
    )
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row as a signed 64-bit integer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in part.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    picked = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return picked.mapInArrow(run, "doc_id long, bits long")


def _postings(max_bits: int):
    """One row per fingerprint and choice of byte positions that a linked pair must share."""
    choices = list(combinations(range(8), 8 - max_bits))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            bits = part.column(0).to_numpy().view(np.uint64)
            for number, positions in enumerate(choices):
                mask = np.uint64(sum(0xFF << (8 * p) for p in positions))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), number, np.int16)), pa.array((bits & mask).view(np.int64)),
                     part.column(0)],
                    ["choice", "shared", "bits"],
                )

    return run


def links_in_list(bits: np.ndarray, group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Spanning forest of the links within each run of equal ``group`` values.

    Rows are compared at growing distances.  Pairs that already hang together
    are skipped, so a dense list costs about one link per row.
    """
    parent = np.arange(len(bits))
    found: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    left, step = np.arange(len(bits)), 0
    while True:
        step += 1
        left = left[left + step < len(bits)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return found
        while not np.array_equal(parent, flat := parent[parent]):
            parent[:] = flat
        open_ = left[parent[left] != parent[left + step]]
        differ = bits[open_] ^ bits[open_ + step]
        # tally the shared positional bytes first: fewer than the guaranteed number cannot be a link
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = (shared >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)
        for i in open_[near].tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((i, i + step))


def _links(max_bits: int):
    """Links within the posting lists of one partition, sorted by list."""

    def linked(choice: np.ndarray, shared: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        change = np.ones(len(bits), bool)
        change[1:] = (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])
        pairs = np.array(links_in_list(bits.view(np.uint64), np.cumsum(change), max_bits), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(bits[pairs[:, 0]]), pa.array(bits[pairs[:, 1]])], ["src", "dst"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = [c.to_numpy() for c in batch.columns]
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now, strict=True)]
            if not len(now[0]):
                continue
            same = (now[0] == now[0][-1]) & (now[1] == now[1][-1])  # the last list may go on in the next batch
            cut = int(np.argmax(same))
            if cut:
                yield linked(*(x[:cut] for x in now))
            held = [x[cut:] for x in now]
        if held is not None:
            yield linked(*held)

    return run


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Fingerprint and group of every row: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest id that can be reached over links of at most ``max_bits`` (1 to 7)
    differing bits.  Null and blank texts have fingerprint zero and are linked
    like any other.  Every input row gives one row; rows with a null id stay,
    but never name a group unless it has no other id.
    """
    if not 1 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 1 and 7")
    rows = store(fingerprints(docs, id_column, text_column, shingle_words), "simhash")
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    postings = distinct.select("bits").mapInArrow(_postings(max_bits), "choice short, shared long, bits long")
    links = (
        postings.repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared", "bits")
        .mapInArrow(_links(max_bits), "src long, dst long")
    )
    groups = connected_components(links).withColumnRenamed("node", "bits")
    placed = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = placed.join(names, "component").select("bits", "component_id")
    return rows.join(of_print, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
