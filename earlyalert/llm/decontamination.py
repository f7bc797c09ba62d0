"""Training documents that contain benchmark items.

The benchmark items form a BM25 inverted index.  Every passage of every
document is a query against it, answered by block-max WAND: items are skipped
as long as the best scores that their terms could add stay below the threshold.
Scores are shares of what an item scores against itself, so one threshold fits
short and long items.  An item found this way counts as leaked only when its
question and its answer both overlap with the passage, word for word.

The index is held in memory by every task, so benchmarks are indexed in blocks
of bounded size and the documents are searched once for each block.  Word
frequencies and lengths are those of the whole benchmark in every block, so
scores do not depend on the blocks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.text import WORD, slices
from earlyalert.session import store

WORDS = re.compile(r"\w+")
K1, B = 1.2, 0.75
# Items whose best scores are kept together.
BLOCK_ITEMS = 8
SHINGLE_WORDS = 5


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


class BenchmarkIndex:
    """BM25 postings with block maxima over items given as (item_id, question words, answer words).

    ``whole`` describes the benchmark that the items are a part of: its number
    of items, their mean and greatest length, and how many have each word.
    """

    def __init__(
        self, items: list[tuple[object, list[str], list[str]]], whole: tuple[int, float, int, dict[str, int]] | None = None
    ):
        self.items = [i for i in items if i[1] or i[2]]
        texts = [q + a for _, q, a in self.items]
        total, mean, self.longest, frequency = whole or (
            len(texts), sum(map(len, texts)) / max(1, len(texts)), max(map(len, texts), default=0),
            Counter(w for t in texts for w in set(t)),
        )
        self.postings: dict[str, tuple[list[int], list[float]]] = {}
        for number, text in enumerate(texts):
            impact = {
                w: math.log(1 + (total - frequency[w] + 0.5) / (frequency[w] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
                for w, n in Counter(text).items()
            }
            own = sum(impact.values())
            for w, x in impact.items():
                at, share = self.postings.setdefault(w, ([], []))
                at.append(number)
                share.append(x / own)
        self.block_best = {}
        for w, (at, share) in self.postings.items():
            blocks = np.array(at) // BLOCK_ITEMS
            firsts = np.flatnonzero(np.diff(blocks, prepend=-1))
            self.block_best[w] = blocks[firsts], np.maximum.reduceat(share, firsts)
        self.best = {w: float(x.max()) for w, (_, x) in self.block_best.items()}

    def search(self, query: set[str], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold``, by block-max WAND.

        The best scores within each block of items are added up for all blocks
        at once; only blocks that can reach the threshold are walked.
        """
        blocks = [self.block_best[w] for w in query if w in self.block_best]
        if not blocks:
            return []
        bounds = np.bincount(np.concatenate([b for b, _ in blocks]), np.concatenate([x for _, x in blocks]))
        found = []
        for block in np.flatnonzero(bounds >= threshold - 1e-9).tolist():
            found += self._walk(query, block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS, threshold)
        return found

    def _walk(self, query: set[str], begin: int, end: int, threshold: float) -> list[tuple[int, float]]:
        """Pivot from item to item between ``begin`` and ``end``, passing over those that no sum of best scores lifts."""
        cursors = []
        for word in query & self.postings.keys():
            at, share = self.postings[word]
            place = bisect_left(at, begin)
            if place < len(at) and at[place] < end:
                cursors.append([at[place], place, at, share, self.best[word]])
        found = []
        while cursors:
            cursors.sort(key=itemgetter(0))
            bound, pivot = 0.0, None
            for item, *_, best in cursors:
                bound += best
                if bound >= threshold - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                return found
            score = 0.0
            for c in cursors:
                if c[0] > pivot:
                    break
                c[1] = bisect_left(c[2], pivot, c[1])
                if c[1] < len(c[2]) and c[2][c[1]] == pivot:
                    score += c[3][c[1]]
                    c[1] += 1
                c[0] = c[2][c[1]] if c[1] < len(c[2]) else end
            if score >= threshold - 1e-9:
                found.append((pivot, score))
            cursors = [c for c in cursors if c[0] < end]
        return found


def overlap(part: list[str], passage: set[tuple[str, ...]], size: int) -> float:
    """Share of the words of ``part`` that lie in a shingle found in the passage."""
    if not part:
        return 1.0
    covered = np.zeros(len(part), bool)
    for i in range(len(part) - size + 1):
        if tuple(part[i : i + size]) in passage:
            covered[i : i + size] = True
    return float(covered.mean())


def leaks_in(text: str | None, index: BenchmarkIndex, threshold: float, min_overlap: float) -> dict[int, tuple]:
    """Leaked items of one text: item number to (score, question overlap, answer overlap)."""
    words = words_of(text)
    found: dict[int, tuple] = {}
    if not index.items or not words:
        return found
    stride = index.longest  # passages of two strides hold every item whole
    best = index.best.get
    bound = np.concatenate(([0.0], np.cumsum([best(w, 0.0) for w in words])))
    for start in range(0, max(1, len(words) - stride), stride):
        end = min(len(words), start + 2 * stride)
        if bound[end] - bound[start] < threshold - 1e-6:
            continue
        passage = words[start:end]
        terms = set(passage)
        shingles: dict[int, set] = {}
        for number, score in index.search(terms, threshold):
            _, *parts = index.items[number]
            values = []
            for part in parts:
                size = min(SHINGLE_WORDS, max(1, len(part)))
                if size not in shingles:
                    shingles[size] = set(zip(*(passage[k:] for k in range(size)), strict=False))
                values.append(overlap(part, shingles[size], size))
            if min(values) >= min_overlap:
                found[number] = max(found.get(number, ()), (score, *values))
    return found


def _item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and distinct words of every item: (block, size, words)."""
    for part in slices(batches):
        texts = [words_of(q) + words_of(a) for q, a in zip(*(part.column(n).to_pylist() for n in ("question", "answer")), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("block"), pa.array(map(len, texts), pa.int64()), pa.array([list(set(t)) for t in texts], pa.list_(pa.string()))],
            ["block", "size", "words"],
        )


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    question_column: str = "text",
    answer_column: str | None = None,
    threshold: float = 0.6,
    min_overlap: float = 0.8,
    block_items: int = 50_000,
    min_words: int = 8,
) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, score, question_overlap, answer_overlap).

    One row for each document row and item leaked into it.  Without an answer
    column the second half of an item's words is taken as its answer.  Null and
    blank texts and items match nothing.  Items of fewer than ``min_words`` words
    are left out, as ordinary texts hold them by chance.  Items that occur twice in the
    benchmark are reported under each of their ids.
    """
    items = benchmark.select(
        F.col(item_column).cast("long").alias("item_id"), F.col(question_column).alias("question"),
        (F.col(answer_column) if answer_column else F.lit(None).cast("string")).alias("answer"),
    ).distinct()
    items = items.where(F.regexp_count(F.concat_ws(" ", "question", "answer"), F.lit(WORD)) >= min_words)
    blocks = max(1, -(-items.count() // block_items))
    picked = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)).cast("int"))
    if blocks > 1:
        sized = store(items.mapInArrow(_item_words, "block int, size long, words array<string>"), "benchmark-items")
        total, length, longest = sized.where("size > 0").agg(F.count(F.lit(1)), F.sum("size"), F.max("size")).first()
        frequency = store(
            sized.select("block", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks")),
            "benchmark-words",
        )
    found = None
    for block in range(blocks):
        whole = None
        if blocks > 1 and total:
            here = frequency.where(F.array_contains("blocks", F.lit(block))).select("word", "n")
            whole = total, length / total, longest, dict(map(tuple, here.collect()))
        rows = items.where(F.col("block") == block).drop("block").collect()
        entries = []
        for item_id, question, answer in sorted(rows, key=repr):
            first, second = words_of(question), words_of(answer)
            if answer_column is None:
                first, second = first[: (len(first) + 1) // 2], first[(len(first) + 1) // 2 :]
            entries.append((item_id, first, second))
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(entries, whole))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part in slices(batches):
                out = [
                    (doc_id, index.items[number][0], *values)
                    for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True)
                    for number, values in sorted(leaks_in(text, index, threshold, min_overlap).items())
                ]
                if out:
                    columns = list(zip(*out, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         *(pa.array(c, pa.float64()) for c in columns[2:])],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

        here = picked.mapInArrow(run, schema)
        found = here if found is None else found.unionByName(here)
    return found
