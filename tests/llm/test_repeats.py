"""Repeated bytes and passages against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earlyalert.llm import jobs
from earlyalert.llm.byte_repeats import repeated_bytes
from earlyalert.llm.passages import repeated_passages
from earlyalert.llm.suffix_array import common_prefix_reaches, suffix_array

SCHEMA = "doc_id long, text string, row string, n int"


@given(st.binary(max_size=60) | st.text("ab", max_size=60).map(str.encode))
@settings(max_examples=300, deadline=None)
def test_suffix_array_equals_plain_sort(data):
    assert suffix_array(data, len(data) + 1).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_common_prefixes():
    data = b"abcdefghijklm-abcdefghijklx"
    for length in range(1, 14):
        got = common_prefix_reaches(data, np.array([0, 0]), np.array([14, 1]), length)
        assert got.tolist() == [data[:length] == data[14 : 14 + length] and 14 + length <= len(data), False]


def spans_of(flags):
    return sum(1 for i, f in enumerate(flags) if f and not (i and flags[i - 1]))


def bytes_by_hand(rows, length):
    seen = {}
    data = [(t or "").encode() for _, t in rows]
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((doc_id, len(d), sum(gone), spans_of(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def words_by_hand(rows, window):
    words = [(t or "").encode().split() for _, t in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words, strict=True):
        if doc_id is not None:
            for i in range(len(w) - window + 1):
                key = tuple(w[i : i + window])
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if doc_id is not None and first[tuple(w[i : i + window])] < doc_id:
                gone[i : i + window] = [True] * window
        kept = b" ".join(x for x, g in zip(w, gone, strict=True) if not g)
        out.append((doc_id, len(w), sum(gone), hashlib.sha256(kept).hexdigest(), spans_of(gone)))
    return sorted(out, key=repr)


def texts_with_repeats():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeéf", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    common, texts = prose(90), [None, "", " \n", "short", "é" * 700, "ab" * 400, "same words " * 90]
    for _ in range(25):  # one passage in ever new surroundings
        texts.append(f"{prose(rng.randint(0, 80))} {common} {prose(rng.randint(0, 80))}")
    base = prose(300).split()
    for _ in range(12):  # near copies
        base = list(base)
        base[rng.randrange(300)] = word()
        texts.append(" ".join(base))
    texts += [prose(200) for _ in range(5)] + [texts[-1], common, common + "\t" + common]
    rows = [(1000 - 7 * i, t) for i, t in enumerate(texts)]
    return rows + [rows[-1], (rows[-1][0], texts[20]), (None, texts[21])]


@pytest.mark.parametrize("crowd", [50_000, 3])
def test_repeated_bytes_equal_brute_force(spark, crowd):
    rows = texts_with_repeats()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = repeated_bytes(docs, crowd=crowd).collect()
    assert sorted(map(tuple, got), key=repr) == bytes_by_hand(rows, 200)


def test_repeated_passages_equal_brute_force(spark):
    rows = texts_with_repeats()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = repeated_passages(docs).collect()
    assert sorted(map(tuple, got), key=repr) == words_by_hand(rows, 50)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_bytes(none).collect() == [] and repeated_passages(none).collect() == []


def test_jobs_equal_brute_force_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.repeated_bytes(spark, folder).collect()), key=repr) == bytes_by_hand(rows, 200)
    assert sorted(map(tuple, jobs.repeated_passages(spark, folder).collect()), key=repr) == words_by_hand(rows, 50)
