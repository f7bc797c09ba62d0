"""Log probabilities of texts under an n-gram model of the whole corpus.

The counts of a large corpus fit on no machine, so each block of documents gets
the part of the model that its own n-grams can ask for:

1. Blocks of documents are stored as word numbers.  Every block sends its
   distinct n-grams, as sorted hashes with their counts in training documents,
   to their owners, which are ranges of hashes.
2. An owner adds up the counts.  It answers every block with a bitmap of the
   n-grams that other blocks have too, and the totals of those.
3. The block smooths the counts, builds its trie (see
   :mod:`earlyalert.llm.ngram_trie`) in a folder of its own that lasts as long
   as the block is scored, maps it into memory and scores its documents.

An n-gram reaches its owner once for each block, however frequent it is.

Every level is smoothed towards the one below: a context that was seen ``c``
times leaves the share ``strength / (c + strength)`` to the shorter context.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.anchors import mixed
from earlyalert.llm.ngram_trie import STEPS, NgramTrie, in_order
from earlyalert.llm.text import lower_ascii, slices
from earlyalert.session import shuffles_freed, store

BLOCK_TOKENS = 1_000_000
# Bits of the hash that tell n-grams of two or more words apart; words keep all bits.
GRAM_BITS = np.uint64(2**64 - 2**8)
# Added to the count of every word; words never seen share one such count.
ADDED = 0.1
# The end of a text, which also stands before its first word.  No word has a blank.
END = b" "

_BLOCKS = "block string, ids array<bigint>, training array<boolean>, sizes array<int>, tokens binary, words binary"


def pack(values: np.ndarray) -> bytes:
    """Compress integers, bytes of equal weight side by side: ascending or small values take little space."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as word numbers; words are numbered by their hash, whose last bit is set."""

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)) | np.uint64(1)
        words, place = np.unique(hashes, return_inverse=True)
        tokens = place.astype(np.int32)[np.concatenate(texts)]
        by_use = np.argsort(-np.bincount(tokens), kind="stable")  # small numbers for frequent words take less space
        words, tokens = words[by_use], np.argsort(by_use).astype(np.int32)[tokens]
        row = (uuid.uuid4().hex, ids, training, [len(t) for t in texts], pack(tokens), pack(words))
        kinds = (pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary())
        names = ["block", "ids", "training", "sizes", "tokens", "words"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    ids, training, texts, numbers, held = [], [], [], {END: 0}, 0
    for part in slices(batches):
        for doc_id, trains, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
            words = [END, *lower_ascii(text or "").split(), END]
            for word in words:
                if word not in numbers:
                    numbers[word] = len(numbers)
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            ids.append(doc_id)
            training.append(trains)
            held += len(words)
            if held >= BLOCK_TOKENS:
                yield block()
                ids, training, texts, numbers, held = [], [], [], {END: 0}, 0
    if ids:
        yield block()


class Block:
    """The n-grams of a stored block, level by level."""

    def __init__(self, row: dict, order: int):
        self.ids, sizes = row["ids"], np.array(row["sizes"], np.int64)
        self.tokens, self.words = unpack(row["tokens"], np.int32), unpack(row["words"], np.uint64)
        self.starts = np.cumsum(sizes) - sizes
        self.age = np.arange(len(self.tokens)) - np.repeat(self.starts, sizes)  # words before, in the same text
        trains = np.repeat(np.array(row["training"], bool), sizes)
        key = word = self.words[self.tokens]
        seen = trains & (self.age > 0)
        self.keys, self.counts = [self.words], [np.bincount(self.tokens[seen], minlength=len(self.words))]
        self.at, self.slots = [None], [None]
        for level in range(2, order + 1):
            key = np.concatenate((key[:1], mixed(key[:-1], word[1:])))
            at = np.flatnonzero(self.age >= max(1, level - 1))
            keys, slot = np.unique(key[at] & GRAM_BITS, return_inverse=True)
            self.keys.append(keys)
            self.counts.append(np.bincount(slot[trains[at]], minlength=len(keys)))
            self.at.append(at)
            self.slots.append(slot)
        pooled = np.concatenate(self.keys)
        self.order = np.argsort(pooled, kind="stable")
        self.pooled = pooled[self.order]

    def totals(self, shared: np.ndarray, answered: np.ndarray) -> list[np.ndarray]:
        """Counts in all blocks, split by level.

        ``shared`` marks the n-grams of :attr:`pooled` that other blocks have too; ``answered`` has their totals.
        """
        out = np.concatenate(self.counts)
        out[self.order[shared]] = answered
        return np.split(out, np.cumsum([len(k) for k in self.keys])[:-1])


def _asks(order: int, owners: int):
    """One row for each block and owner: the block's n-grams in the owner's range of hashes, and their counts."""
    borders = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            block = Block(part.to_pylist()[0], order)
            counts = np.concatenate(block.counts)[block.order]
            cuts = np.searchsorted(block.pooled, borders)
            keys, counts = np.split(block.pooled, cuts), np.split(counts, cuts)
            some = [i for i, k in enumerate(keys) if len(k)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column(0)[0].as_py()] * len(some)), pa.array(some, pa.int32()),
                 pa.array([pack(np.diff(keys[i], prepend=np.uint64(0))) for i in some], pa.binary()), pa.array([pack(counts[i]) for i in some], pa.binary())],
                ["block", "owner", "keys", "counts"],
            )

    return run


def _answers(asks: pa.Table) -> pa.Table:
    """For every block that asked one owner: which n-grams it shares, and their totals; also how many known words the owner has."""
    keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in asks["keys"].to_pylist()]
    counts = np.concatenate([unpack(c, np.int64) for c in asks["counts"].to_pylist()])
    distinct, slot, blocks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, slot, counts)
    known = int(((distinct & np.uint64(1) == 1) & (totals > 0)).sum())
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    shared = np.split(blocks[slot] > 1, cuts)
    answers = [pack(t[s]) for t, s in zip(np.split(totals[slot], cuts), shared, strict=True)]
    return pa.table({
        "block": asks["block"], "owner": asks["owner"], "size": pa.array(map(len, keys), pa.int32()),
        "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()), "totals": pa.array(answers, pa.binary()),
        "known_words": pa.array([known] * len(keys), pa.int64()),
    })


def build_trie(block: Block, totals: list[np.ndarray], tokens: int, words: int, strength: float) -> NgramTrie:
    """Trie of all n-grams of a block that occur in training documents, with smoothed probabilities."""
    smoothed = (totals[0] + ADDED) / (tokens + ADDED * (words + 1))
    trie = NgramTrie(smoothed)
    node = rank = block.tokens.astype(np.int64)
    seen = totals[0]
    for at, slot, total in zip(block.at[1:], block.slots[1:], totals[1:], strict=True):
        example = np.empty(len(total), np.int64)
        example[slot] = at  # any place of the n-gram shows its context and its last word
        parent, symbol, lower = node[example - 1], rank[example], node[example]
        kept = np.flatnonzero((total > 0) & (parent >= 0) & (lower >= 0))
        kept = kept[in_order(parent[kept], symbol[kept])]
        parent, symbol, lower, total = parent[kept], symbol[kept], lower[kept], total[kept]
        probabilities = (total + strength * smoothed[lower]) / (seen[parent] + strength)
        trie.add_level(parent, symbol, probabilities, strength / (seen + strength))
        begins = np.searchsorted(parent, parent)
        places = np.full(len(example), -1)
        places[kept] = np.arange(len(kept))
        ranks = np.full(len(example), -1)
        ranks[kept] = np.arange(len(kept)) - begins
        node, rank = np.full(len(block.tokens), -1), np.full(len(block.tokens), -1)
        node[at], rank[at] = places[slot], ranks[slot]
        smoothed, seen = probabilities, total
    return trie


def _scores(order: int, tokens: int, words: int, strength: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            row = part.to_pylist()[0]
            block = Block(row, order)
            answers = sorted(row["answers"], key=lambda a: a["owner"])
            shared = [np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=a["size"]) for a in answers]
            totals = block.totals(np.concatenate(shared).astype(bool), np.concatenate([unpack(a["totals"], np.int64) for a in answers]))
            with tempfile.TemporaryDirectory() as folder:
                build_trie(block, totals, tokens, words, strength).save(folder)
                codes = NgramTrie.open(folder).codes(block.tokens, block.age)
            plain = np.log10((totals[0] + ADDED) / (tokens + ADDED * (words + 1)))[block.tokens]
            known = (totals[0] > 0)[block.tokens].astype(np.int64)
            for values in (codes, plain, known):
                values[block.starts] = 0  # nothing is asked of what stands before the first word
            sums = [np.add.reduceat(v, block.starts) for v in (codes, plain, known)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids, pa.int64()), pa.array(row["training"], pa.bool_()),
                 pa.array(np.array(row["sizes"], np.int64) - 1), pa.array(sums[2]), pa.array(sums[1]), pa.array(-sums[0] / STEPS)],
                ["doc_id", "training", "n_tokens", "n_known", "base_score", "score"],
            )

    return run


def language_model_scores(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", order: int = 3,
    strength: float = 50.0,
) -> DataFrame:
    """Score every row by a model of the rows where ``training`` is true.

    Returns (doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score).  Tokens are words, runs of characters other than ASCII white space
    with A-Z in lower case, and one end for each text.  ``score`` is the log10
    probability of the text under n-grams of up to ``order`` words;
    ``base_score`` that under single words.  ``n_known`` counts the tokens that
    occur in training texts, ``train_tokens`` all tokens of those.

    A null text counts as empty: it has one token, its end.  A null ``training``
    is false.  Every input row gives one row, whether or not its id repeats or
    is null.  Without training rows no token is known.  Words are told apart by
    63-bit hashes, longer n-grams by 56-bit ones: of 10**12 different ones, about
    one in 70,000 shares its count with another.  Memory grows with the longest text and the size of a block.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    picked = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text_column).alias("text"),
    )
    blocks = store(picked.mapInArrow(_blocks, _BLOCKS), "language-model-blocks")
    sizes = F.aggregate(
        F.arrays_zip("training", "sizes"), F.lit(0).cast("long"),
        lambda total, d: total + F.when(d["training"], d["sizes"] - 1).otherwise(0),
    )
    number, tokens = blocks.select(F.count(F.lit(1)), F.coalesce(F.sum(sizes), F.lit(0))).first()
    owners = max(number, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    with shuffles_freed(docs.sparkSession):  # the n-grams take more space than all the rest
        answers = store(
            blocks.mapInArrow(_asks(order, owners), "block string, owner int, keys binary, counts binary")
            .groupBy("owner").applyInArrow(_answers, "block string, owner int, size int, shared binary, totals binary, known_words long"),
            "language-model-counts",
        )
    words = answers.groupBy("owner").agg(F.max("known_words").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("owner", "size", "shared", "totals")).alias("answers"))
    return blocks.join(gathered, "block").mapInArrow(
        _scores(order, tokens, words, strength),
        "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double",
    ).withColumn("train_tokens", F.lit(tokens).cast("long"))
