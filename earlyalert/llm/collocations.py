"""Collocations: phrases whose words occur together far more often than apart.

Phrases are mined as sorted relations, one level for each length (the SETM way
of mining sequences).  A relation states which frequent phrase starts at each
position of the texts.  Joining it with itself at the adjacent position of the
same piece gives the phrases that are one word longer.  They are counted, and
only positions of frequent ones go on to the next level, so each relation is
smaller than the one before.

A relation is stored in blocks of whole documents.  Within a block a position
holds a small number, and a list next to it gives the phrase that each number
stands for.  The join of adjacent positions never leaves the block.  What moves
between blocks is one row for each different phrase in it.  Phrases are known by
the pair of shorter phrases that make them up, so counts are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlyalert.llm.text import lower_ascii, slices
from earlyalert.session import Scratch, shuffles_freed, store

# Phrases have up to so many words.
LONGEST = 4
# A word or phrase is frequent from so many occurrences on.
MIN_COUNT = 30
# A phrase gives way to a longer one around it that occurs at least this often, in percent.
COVERED_PERCENT = 80
# Best phrases of each language.
TOP = 2_000
# Words of a block, but for the last document in it.
BLOCK_WORDS = 1_000_000
# Pairs of phrases are counted in so many rounds, each with a share of the different pairs, and relations
# are joined in as many, each with a share of the blocks.  Only what one round exchanges is on disk at a time.
ROUNDS = 2
# Texts are cut into words in parts of about this many bytes, at the end of a piece.
PART_BYTES = 1 << 20

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0A-\x0D]+|[.,;:!?\x0A-\x0D]+")
SEPARATOR = re.compile(rb"[.,;:!?\x0A-\x0D]")
BREAK = -1

BLOCKS = "block long, codes array<int>, langs array<string>, words array<string>, counts array<long>"
RELATION = "block long, codes array<int>, phrases array<long>"
PAIRS = "block long, n long, code int, left long, right long"


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a long text at ends of pieces."""
    start = 0
    while len(text) - start > PART_BYTES:
        end = SEPARATOR.search(text, start + PART_BYTES)
        if end is None:
            break
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


class _Codes(dict):
    """Numbers for the words of one language; words met for the first time go on the block's list."""

    def __init__(self, lang: str, langs: list[str], words: list[bytes]):
        super().__init__()
        self.lang, self.langs, self.words = lang, langs, words

    def __missing__(self, word: bytes) -> int:
        if word[0] in SEPARATORS:
            code = BREAK
        else:
            code = len(self.words)
            self.langs.append(self.lang)
            self.words.append(word)
        self[word] = code
        return code


def _word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of consecutive documents; breaks stand between pieces and documents."""
    schema = pa.schema(
        [("block", pa.int64()), ("codes", pa.list_(pa.int32())), ("langs", pa.list_(pa.string())),
         ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]
    )
    first = TaskContext.get().partitionId() << 32
    made, size = 0, 0
    langs: list[str] = []
    words: list[bytes] = []
    by_lang: dict[str, _Codes] = {}
    parts: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        codes = np.concatenate(parts)
        counts = np.bincount(codes[codes >= 0], minlength=len(words))
        columns = [pa.array([first + made], pa.int64())]
        for values in (codes, pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), counts):
            values = pa.array(values) if isinstance(values, np.ndarray) else values
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        return pa.record_batch(columns, schema=schema)

    for batch in slices(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if lang not in by_lang:
                by_lang[lang] = _Codes(lang, langs, words)
            number = by_lang[lang].__getitem__
            for part in _parts(lower_ascii(text)):
                parts.append(np.fromiter(map(number, TOKEN.findall(part)), np.int32))
                size += len(parts[-1])
            parts.append(np.array([BREAK], np.int32))
            if size >= BLOCK_WORDS:
                yield block()
                made, size = made + 1, 0
                langs, words, by_lang, parts = [], [], {}, []
    if size:
        yield block()


def _adjacent(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a phrase starts and another one starts a word later, and both as one number."""
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    return at, codes[at].astype(np.int64) * width + codes[at + 1]


def _pairs(share: int = 0, shares: int = 1):
    """Different pairs of phrases at adjacent positions of each block, with their number; those of one share of all pairs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            phrases = batch["phrases"][0].values.to_numpy()
            _, keys = _adjacent(batch["codes"][0].values.to_numpy(), len(phrases))
            keys, counts = np.unique(keys, return_counts=True)
            left, right = (phrases[side] for side in np.divmod(keys, max(len(phrases), 1)))
            here = np.flatnonzero((left + right) % shares == share)
            columns = {
                "block": np.full(len(here), batch["block"][0].as_py(), np.int64), "n": counts[here].astype(np.int64),
                "code": here.astype(np.int32), "left": left[here], "right": right[here],
            }
            yield from pa.table(columns).to_batches(max_chunksize=100_000)

    return run


def _relation(block: int, codes: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array([block], pa.int64()), pa.array([codes], pa.list_(pa.int32())), pa.array([phrases], pa.list_(pa.int64()))]
    return pa.record_batch(arrays, names=["block", "codes", "phrases"])


def _keep(words: bool):
    """Next relation: positions where a frequent word starts, or a frequent pair of phrases.

    Phrases come with the code that the block has for them: the number of the
    word, or the place of the pair among its different ones.
    """

    def run(relation: pa.Table, frequent: pa.Table) -> pa.Table:
        if not (len(relation) and len(frequent)):
            return pa.Table.from_batches([_relation(0, np.empty(0, np.int32), np.empty(0, np.int64)).slice(1)])
        codes = relation["codes"][0].values.to_numpy()
        if words:
            at = np.flatnonzero(codes >= 0)
            found = codes[at]
        else:
            at, keys = _adjacent(codes, len(relation["phrases"][0]))
            _, found = np.unique(keys, return_inverse=True)
        renumbered = np.full(found.max(initial=0) + 1, BREAK, np.int32)
        renumbered[frequent["code"].to_numpy()] = np.arange(len(frequent))
        longer = np.full(len(codes), BREAK, np.int32)
        longer[at] = renumbered[found]
        return pa.Table.from_batches([_relation(relation["block"][0].as_py(), longer, frequent["phrase"].to_numpy())])

    return run


def _frequent(
    listed: DataFrame, keys: list[str], min_count: int, scratch: Scratch, share: int = 0, shares: int = 1
) -> DataFrame:
    """What occurs at least ``min_count`` times: (block, code, phrase) for each block that has it, once with its count.

    ``listed`` has one row for each block and key, so even the most frequent one
    has no more rows than there are blocks.  All rows of a key meet in one task,
    which counts it and numbers it in column ``phrase``.  Numbers of different shares differ.
    """
    same = Window.partitionBy(*keys)
    # small numbers take less space in the next exchange: place in the partition first, then the partition
    partitions = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    row = (place * partitions + F.spark_partition_id()) * shares + share
    counted = (
        listed.repartition(partitions, *keys).withColumn("row", row)
        .withColumns({"total": F.sum("n").over(same), "phrase": F.min("row").over(same)}).where(F.col("total") >= min_count)
    )
    # the text of a phrase stands in one of its rows only
    first = F.col("row") == F.col("phrase")
    return scratch.store(
        counted.select("block", "code", "phrase", *[F.when(first, F.col(c)).alias(c) for c in keys], F.when(first, F.col("total")).alias("n")),
        "phrases-found",
    )


def _once(found: DataFrame) -> DataFrame:
    """Each frequent phrase once, with its count."""
    return store(found.where("n is not null").drop("block", "code"), "phrases")


def _next_relation(relation: DataFrame, found: DataFrame, words: bool, scratch: Scratch) -> list[DataFrame]:
    """Semi-join of a relation with the frequent phrases found in each of its blocks, one block at a time."""
    phrases, parts = found.select("block", "code", "phrase"), []
    for i in range(ROUNDS):
        sides = [side.where(F.pmod(F.xxhash64("block"), F.lit(ROUNDS)) == i).groupBy("block") for side in (relation, phrases)]
        parts.append(scratch.store(sides[0].cogroup(sides[1]).applyInArrow(_keep(words), RELATION), "phrase-relation", long_rows=True))
    return parts


def frequent_phrases(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST
) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases of each length, and the number of words of each language.

    The first table holds frequent words (phrase, lang, text, n, heads, tails).
    Each further one also has ``left`` and ``right``, the phrases without the last and
    the first word.  ``heads`` and ``tails`` list how often the parts occur when the phrase is cut
    after 1, 2, ... words.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text")
    ).where(F.col("text").isNotNull())
    scratch = Scratch()
    blocks = scratch.store(texts.mapInArrow(_word_blocks, BLOCKS), "phrase-blocks", long_rows=True)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("code", "w"))
    listed = listed.select("block", "code", F.col("w.langs").alias("lang"), F.col("w.words").alias("text"), F.col("w.counts").alias("n"))
    totals = store(listed.groupBy("lang").agg(F.sum("n").alias("n")), "phrase-totals")
    none = F.expr("cast(array() as array<bigint>)")
    with shuffles_freed(docs.sparkSession):
        found = _frequent(listed, ["lang", "text"], min_count, scratch)
        levels = [_once(found).withColumns({"heads": none, "tails": none})]
        parts = _next_relation(blocks.select("block", "codes"), found, True, scratch)
        scratch.free(blocks, found)
        keys = ["left", "right"]
        for _ in range(2, longest):
            relation = reduce(DataFrame.unionByName, parts)
            shares = [
                _frequent(relation.mapInArrow(_pairs(i, ROUNDS), PAIRS), keys, min_count, scratch, i, ROUNDS) for i in range(ROUNDS)
            ]
            found = reduce(DataFrame.unionByName, shares)
            levels.append(store(_spelt(_once(found), levels[-1]), "phrase-level"))
            before, parts = parts, _next_relation(relation, found, False, scratch)
            scratch.free(*before, *shares)
        # the longest phrases are only counted
        last = reduce(DataFrame.unionByName, parts).mapInArrow(_pairs(), PAIRS).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        levels.append(store(_spelt(last.withColumn("phrase", F.monotonically_increasing_id()), levels[-1]), "phrase-level"))
        scratch.free(*parts)
    return levels, totals


def _spelt(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Text of longer phrases, and the counts of the parts of every cut."""
    side = lambda name: shorter.select(
        F.col("phrase").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("lang", "text", "n", "heads", "tails")]
    )
    return pairs.join(side("left"), "left").join(side("right").drop("right_lang"), "right").select(
        "phrase", "left", "right", F.col("left_lang").alias("lang"),
        F.concat_ws(" ", "left_text", F.substring_index("right_text", " ", -1)).alias("text"), "n",
        F.concat("left_heads", F.array("left_n")).alias("heads"), F.concat(F.array("right_n"), "right_tails").alias("tails"),
    )


def weakest_cut() -> Column:
    """(score, words before the cut, l, r) of the cut with the lowest score, the earliest among equal ones."""
    return F.expr(
        """array_min(transform(arrays_zip(heads, tails), (cut, k) -> struct(
            cast(2000000 as decimal(7,0)) * cast(n as decimal(20,0))
                div (cast(cut.heads as decimal(20,0)) + cast(cut.tails as decimal(20,0))) as score,
            k + 1 as words, cut.heads as l, cut.tails as r)))"""
    )


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, ranked.

    The phrases of a language are first ranked in many parts, so that one task
    sees only the best of each part.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("text")]
    part = F.pmod(F.xxhash64("text"), F.lit(256))
    some = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    return (
        some.where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= top)
    )


def collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST,
    covered_percent: int = COVERED_PERCENT, top: int = TOP,
) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in each language.

    Words are compared without regard to the case of A-Z; phrases don't reach
    over punctuation or line ends.  The score of a phrase is how often it occurs
    next to how often the two parts of its weakest cut occur, times 2,000,000.
    A phrase gives way to a longer one that covers ``covered_percent`` of its
    occurrences.  Returns (lang, rank, phrase, a, l, r, n, score): ``a``
    occurrences, ``l`` and ``r`` of the parts, ``n`` words of the language.

    Null texts count as empty, a null language as ``und``.  Repeated rows count
    each time.  Tables without words or frequent phrases give no rows.
    """
    levels, totals = frequent_phrases(docs, text_column, lang_column, min_count, longest)
    kept = None
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            around = longer.select(F.explode(F.array("left", "right")).alias("phrase"), F.col("n").alias("around"))
            level = level.join(around.groupBy("phrase").agg(F.max("around").alias("around")), "phrase", "left").where(
                F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * covered_percent)
            )
        scored = level.select("lang", "text", F.col("n").alias("a"), F.inline(F.array(weakest_cut())))
        kept = scored if kept is None else kept.unionByName(scored)
    return _best(kept, top).join(F.broadcast(totals) if totals.count() <= 100_000 else totals, "lang").select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"
    )
