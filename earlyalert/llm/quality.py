"""Quality rules as a cascade that rejects bad texts early and cheaply.

A text is rejected as soon as one rule fails, so the order of the rules decides
how much work a corpus costs.  :func:`order_rules` times every rule on a sample
and counts what it rejects there.  Rules that reject most for their cost come
first.  :func:`first_failure` then tests each text in that order and stops at
the first failure.  The order never changes which texts are kept.

Everything runs as DataFrame expressions in a single pass over the texts,
without a shuffle.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.session import store

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Words of a window when repeated stretches of a text are looked for.
WINDOW = 8
# Texts that the rules are timed on, and the number of files that they come from.
SAMPLE_ROWS = 2_000
SAMPLE_FILES = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space.  Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lines_of(text: Column) -> Column:
    """Lines of a text that have a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines_of(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found at least twice in the text.

    Windows are compared by 64-bit hashes within one text only.  Most texts
    repeat none, which a count of distinct hashes shows before anything is sorted.
    """

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(window)]))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = let(
            placed,
            lambda all_: F.filter(
                all_,
                lambda w, k: w["hash"].eqNullSafe(F.get(all_, k - 1)["hash"]) | w["hash"].eqNullSafe(F.get(all_, k + 1)["hash"]),
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda w: w["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last")),
            lambda sofar, at: F.struct(
                (sofar["words"] + F.least(at - sofar["last"], F.lit(window))).alias("words"), at.alias("last")
            ),
            lambda done: done["words"],
        )

    count = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: let(
            windows(hashes), lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)
        ),
    )
    return F.when(F.size(words) > window, count).otherwise(0).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named condition under which a text is rejected; null counts as passed."""

    name: str
    fails: Column


def quality_rules(text: Column) -> list[Rule]:
    """The rules for running text, over the columns that :func:`measured` adds.

    Those that need more than these columns look at the text themselves, so
    they cost nothing for texts rejected before.
    """
    words = F.greatest("n_words", F.lit(1))
    lines = F.greatest(F.size(lines_of(text)), F.lit(1))
    share_without_letter = F.size(F.filter(words_of(text), lambda w: ~w.rlike(r"\p{L}"))) / words
    unfinished = F.size(F.filter(lines_of(text), lambda line: line.rlike(r"(\.\.\.|…)\s*$"))) / lines
    return [
        Rule("few words", F.col("n_words") < 20),
        Rule("repeated words", 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        Rule("many symbols", F.col("n_symbols") > 0.1 * words),
        Rule("odd word length", ~(F.col("word_chars") / words).between(2.5, 12)),
        Rule("repeated lines", F.col("n_dup_lines") > 0.3 * lines),
        Rule("few letters", share_without_letter > 0.3),
        Rule("unfinished lines", unfinished > 0.3),
    ]


# Rules that hold for every corpus, whatever else is judged.
BASE_RULES = ("few words", "repeated words")


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to every row."""
    text = F.col(text_column)
    words = F.col("_words")
    return docs.withColumn("_words", words_of(text)).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count(text, F.lit(SYMBOL)), F.lit(0)).cast("long"),
            "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated_words(words),
        }
    ).drop("_words")


def sample_rows(table: DataFrame, rows: int = SAMPLE_ROWS, files: int = SAMPLE_FILES, seed: int = 42) -> DataFrame:
    """About ``rows`` rows of a stored table, drawn from a few of its files so that the rest isn't read."""
    stored = sorted(table.inputFiles())
    if not stored:
        return table
    few = [unquote(name) for name in random.Random(seed).sample(stored, min(files, len(stored)))]
    part = table.sparkSession.read.schema(table.schema).parquet(*few)
    return part.sample(min(1.0, rows / max(part.count(), 1)), seed)


def order_rules(sample: DataFrame, rules: Iterable[Rule]) -> list[Rule]:
    """Rules by rejected texts per second on ``sample``, best first.

    Each rule's time is the better of two runs over the sample, less that of a
    plain count.  Rules that reject nothing there go last, the cheapest first.
    """
    rows = store(sample, "rule-sample")

    def timed(condition: Column) -> tuple[int, float]:
        best, rejected = float("inf"), 0
        for _ in range(2):
            start = time.perf_counter()
            rejected = rows.agg(F.count_if(condition)).first()[0]
            best = min(best, time.perf_counter() - start)
        return rejected, best

    idle = timed(F.lit(False))[1]
    costs = []
    for rule in rules:
        rejected, seconds = timed(rule.fails)
        cost = max(seconds - idle, 1e-4)
        costs.append((-rejected / cost, cost, rule.name, rule))
    return [rule for *_, rule in sorted(costs, key=lambda c: c[:3])]


def first_failure(rules: Iterable[Rule]) -> Column:
    """Name of the first rule that rejects a row, null if none does; later rules are not computed."""
    failed = F.lit(None).cast("string")
    for rule in reversed(list(rules)):
        failed = F.when(rule.fails, F.lit(rule.name)).otherwise(failed)
    return failed


def judge(docs: DataFrame, sample: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict of every row.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, failed_rule).  ``sample`` is a small part
    of ``docs`` that only decides the order of the rules; it may be empty.
    ``failed_rule`` is the rule that rejected a text first, so it can change
    with that order, while ``kept`` can't.  Null counts as empty text, which is
    rejected.  Every input row gives one row, whether or not its id repeats.
    """
    plain = lambda rows: rows.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rules = quality_rules(F.col("text"))
    ordered = order_rules(measured(plain(sample)), rules)
    base = [rule.fails for rule in rules if rule.name in BASE_RULES]
    judged = measured(plain(docs)).withColumn("failed_rule", first_failure(ordered))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (base[0] | base[1]).alias("base_failed"), F.col("failed_rule").isNull().alias("kept"), "failed_rule",
    )
