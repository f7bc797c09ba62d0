"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts to
Latin ones, digits and symbols that stand for letters to those letters, all
other characters to blanks.  One Aho-Corasick automaton then finds all lexicon
entries, which are word beginnings, in a single pass.  Matches inside an
exception phrase do not count.  The summed weights are set against the length
of the text and turned into a probability.

The lexicon is learnt from labelled documents: a word beginning enters when it
is clearly more frequent in toxic texts, weighted by its log rate ratio.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.llm.text import slices
from earlyalert.session import store

# Letters of other scripts that look like Latin ones, and the letters they stand for.
LOOKALIKES = str.maketrans("абеіјкмнорсԁтухѕνοαρτωι", "abeijkmhopcdtyxsvoaptwi")
# Digits and symbols written for letters.
STAND_INS = str.maketrans("013457@$", "oieastas")
# Harmless phrases that contain a word of abuse.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "scum line", "sore loser")

_NOT_LETTERS = re.compile(r"[\W_]+")
_OTHER_SCRIPT = re.compile("[\u0370-\u052f]")
_STAND_IN = re.compile(r"[013457@$]")

# Labelled texts that a lexicon is learnt from.
SAMPLE_ROWS = 20_000
# Lengths of the word beginnings that may enter the lexicon.
SHORTEST, LONGEST = 4, 10


def fold(text: str | None) -> str:
    """Letters only, undisguised, with one blank before, between and after words."""
    plain = (text or "").lower()
    if _OTHER_SCRIPT.search(plain):
        plain = plain.translate(LOOKALIKES)
    if _STAND_IN.search(plain):
        plain = plain.translate(STAND_INS)
    return f" {_NOT_LETTERS.sub(' ', plain).strip()} "


@dataclass
class Lexicon:
    """Weighted word beginnings and the logistic curve over a text's features."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, ...] = (-4.0, 1.0, 0.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def automaton(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(f" {entry}", (len(entry), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(fold(phrase), (len(fold(phrase)) - 2, 0.0))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def features(self, text: str | None) -> tuple[float, float, float]:
        """1, the matched weight for each hundred words (log scale), and the matched weight (log scale)."""
        folded = fold(text)
        longest: dict[int, tuple[int, float]] = {}
        covered: list[tuple[int, int]] = []
        if len(self.automaton()):
            for end, (size, weight) in self.automaton().iter(folded):
                if weight:
                    start = end - size
                    longest[start] = max(longest.get(start, (0, 0.0)), (size, weight))
                else:
                    covered.append((end - size - 1, end))
        total = sum(w for at, (_, w) in longest.items() if not any(a <= at < b for a, b in covered))
        words = max(1, folded.count(" ") - 1)
        return 1.0, math.log1p(100 * total / (words + 10)), math.log1p(total)

    def score(self, text: str | None) -> float:
        z = sum(c * x for c, x in zip(self.curve, self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of word beginnings in toxic and other texts, and in how many toxic texts."""
    toxic, clean, texts = Counter(), Counter(), Counter()
    for part in slices(batches):
        for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            words = Counter(fold(text).split())
            here = toxic if label else clean
            found = set()
            for word, n in words.items():
                for size in range(SHORTEST, min(len(word), LONGEST) + 1):
                    here[word[:size]] += n
                    found.add(word[:size])
            here[""] += sum(words.values())
            if label:
                texts.update(found)
    keys = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in (toxic, clean, texts))],
        ["entry", "toxic", "clean", "texts"],
    )


def _fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def sample_labels(labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id", max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Ids and labels of at most about ``max_rows`` labelled rows, chosen by a hash of the id.

    One row for each id; of differing labels the greatest counts.  The result is
    small enough to be sent to all executors, so that texts needn't be moved to
    their labels.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    n = known.count()
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(17)), F.lit(1 << 30))
    drawn = known.where(draw < int((1 << 30) * min(1.0, max_rows / max(n, 1))))
    return drawn.groupBy(id_column).agg(F.max(label_column).alias(label_column))


def learn_lexicon(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    max_entries: int = 2_000,
    min_ratio: float = 8.0,
    min_texts: int = 4,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """Learn a lexicon from rows with a 0/1 label, for example those of :func:`sample_labels`.

    A word beginning of at least four letters enters when its rate in toxic texts is at least
    ``min_ratio`` times its rate in others and it occurs in ``min_texts`` toxic
    texts; the ``max_entries`` most telling ones are used.  Of nested beginnings the longer one is kept if it accounts for nearly
    all toxic occurrences of the shorter one, else only if it is clearly more
    telling.  Rows with a null label are ignored.  Labels of one kind only, or
    none, teach nothing: the lexicon is empty and every text scores low.
    """
    sample = store(
        labelled.where(F.col(label_column).isNotNull())
        .select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")),
        "labelled-texts",
    )
    kinds = sample.select("label").distinct().limit(2).count()
    if kinds < 2:
        return Lexicon({}, exceptions)
    counts = (
        sample.mapInArrow(_beginnings, "entry string, toxic long, clean long, texts long")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum("texts").alias("texts"))
    )
    totals = counts.where("entry = ''").first()
    prior = (totals["toxic"] + 1) / (totals["clean"] + 1)
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) / prior
    entries = (
        counts.where((F.col("texts") >= min_texts) & (F.col("entry") != "") & (ratio >= min_ratio))
        .orderBy(F.desc(ratio * F.sqrt("toxic")), "entry").limit(max_entries)
        .select("entry", "toxic", F.log(ratio).alias("weight")).collect()
    )
    longer = Counter()
    for r in entries:
        longer[r["entry"][:-1]] = max(longer[r["entry"][:-1]], r["toxic"])
    weights: dict[str, float] = {}
    for entry, toxic, weight in sorted(map(tuple, entries)):
        if longer[entry] >= 0.95 * toxic:
            continue
        shorter = max((weights[entry[:k]] for k in range(SHORTEST, len(entry)) if entry[:k] in weights), default=0.0)
        if weight > shorter + 1:
            weights[entry] = weight
    lexicon = Lexicon(weights, exceptions)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = np.array([lexicon.features(t) for t in part.column(0).to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*map(pa.array, values.T), part.column(1)], ["a", "b", "c", "label"])

    table = sample.mapInArrow(measure, "a double, b double, c double, label int").toPandas().to_numpy(float)
    table = table[np.lexsort(table.T)]  # the same order of summation in every run
    lexicon.curve = _fit_curve(table[:, :3], table[:, 3])
    return lexicon


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability between 0 and 1 that a text is toxic; null and empty texts get the lowest one."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return scored(text)
