"""The n-gram model against counts by hand, and its coder against plain arrays, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earlyalert.llm import jobs, language_model
from earlyalert.llm.elias_fano import EliasFano
from earlyalert.llm.language_model import ADDED, language_model_scores
from earlyalert.llm.ngram_trie import STEPS

SCHEMA = "doc_id long, text string, training string, score int"


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**40)), max_size=300), st.lists(st.integers(0, 2**41), max_size=50))
@settings(max_examples=150, deadline=None)
def test_elias_fano_equals_plain_array(values, others):
    values = np.array(sorted(values), np.int64)
    coded = EliasFano.encode(values)
    assert coded.access(np.arange(len(values))).tolist() == values.tolist()
    asked = np.array([*values.tolist(), *(v + 1 for v in values.tolist()), *others], np.int64)
    place, equal = coded.successor(asked)
    assert place.tolist() == np.searchsorted(values, asked).tolist()
    assert equal.tolist() == np.isin(asked, values).tolist()


def by_hand(rows, order, strength):
    """Scores straight from the definition of the smoothing."""
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    counts = Counter()
    for _, text, trains in rows:
        words = [None, *split(text), None]
        for i in range(1, len(words)):
            counts.update(tuple(words[i - k : i + 1]) for k in range(order if trains else 0) if k <= max(1, i))
            # before the first word stands one end only
    single = {g[0]: n for g, n in counts.items() if len(g) == 1}
    total, distinct = sum(single.values()), len(single)

    def p(gram):
        if len(gram) == 1:
            return (single.get(gram[0], 0) + ADDED) / (total + ADDED * (distinct + 1))
        return (counts[gram] + strength * p(gram[1:])) / (counts[gram[:-1]] + strength)

    out = []
    for doc_id, text, trains in rows:
        words = [None, *split(text), None]
        score = sum(math.log10(p(tuple(words[max(0, i - order + 1) : i + 1]))) for i in range(1, len(words)))
        base = sum(math.log10(p((w,))) for w in words[1:])
        out.append((doc_id, bool(trains), len(words) - 1, sum(w in single for w in words[1:]), total, base, score))
    return sorted(out, key=repr)


def odd_rows():
    rng = random.Random(3)
    words = ["the", "The", "cat", "sat", "on", "mat", "Ä", "ä", "x y", "1", "end"]
    texts = [" ".join(rng.choices(words, weights=range(11, 0, -1), k=rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", "  \n", "never seen words", "the " * 3000, texts[0], texts[0]]
    return [(i, t, i % 4 > 0) for i, t in enumerate(texts)] + [(5, texts[5], True), (None, "the cat", True)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
@pytest.mark.parametrize("block", [100, 10**6])
def test_scores_equal_definition(spark, monkeypatch, order, block):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    rows = odd_rows()
    df = spark.createDataFrame([(i, t, str(trains), 0) for i, t, trains in rows], SCHEMA).repartition(3)
    got = language_model_scores(df, F.col("training") == "True", order=order, strength=2.0)
    got = got.select("doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()
    for a, b in zip(sorted(map(tuple, got), key=repr), by_hand(rows, order, 2.0), strict=True):
        assert a[:5] == b[:5]
        assert a[5] == pytest.approx(b[5], rel=1e-9)
        assert abs(a[6] - b[6]) <= a[2] * order / STEPS


def test_two_words_before_count_by_default(spark):
    rows = [(i, "red then stop" if i % 2 else "green then go", True) for i in range(200)]
    got = language_model_scores(spark.createDataFrame([(i, t, None, 0) for i, t, _ in rows], SCHEMA), F.lit(True)).collect()
    want = {r[0]: r[-1] for r in by_hand(rows, 3, 50.0)}
    assert all(abs(r.score - want[r.doc_id]) <= r.n_tokens * 3 / STEPS for r in got)


def test_no_rows_and_no_training_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_model_scores(empty, F.lit(True)).collect() == []
    (row,) = language_model_scores(spark.createDataFrame([(1, "a b", None, 1)], SCHEMA), F.col("training") == "x").collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)


def test_context_helps_on_held_out_documents(spark):
    scores = jobs.language_model_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out")
    model, base, tokens = scores.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert model / tokens > base / tokens + 0.1
