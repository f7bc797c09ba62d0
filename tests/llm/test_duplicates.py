"""Exact and SimHash duplicates against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from earlyalert.llm import golomb, jobs
from earlyalert.llm.exact import exact_duplicates
from earlyalert.llm.simhash import links_in_list, near_duplicate_groups

SCHEMA = "doc_id long, text string, bits int, owner string"


@given(st.sets(st.integers(0, 2**48 - 1), max_size=200))
@settings(max_examples=60, deadline=None)
def test_golomb_round_trip(values):
    ordered = np.array(sorted(values), np.int64)
    assert golomb.decode(golomb.encode(ordered, 48)).tolist() == ordered.tolist()


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def exact_by_hand(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[lowered(text)]
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(lowered(text).encode()).hexdigest()
        out.append((doc_id, keep, len(ids), doc_id == keep, digest))
    return sorted(out, key=repr)


def odd_rows():
    texts = ["Copy me", "copy ME", "ÀB", "àb", "Àb", "", None, " ", "x" * 50_000, "X" * 50_000, "alone", "same", "same"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(11, "same"), (None, "alone"), (None, "nobody else")]
    return rows + [(100 + i, "hot text") for i in range(300)]


@pytest.mark.parametrize("owners", [1, 7])
def test_exact_duplicates_equal_brute_force(spark, owners):
    rows = odd_rows()
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, exact_duplicates(df, owners=owners).collect()), key=repr)
    assert got == exact_by_hand(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).collect() == []
    assert near_duplicate_groups(none).collect() == []


def simhash_by_hand(text):
    words = lowered(text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, max_bits):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if bin(prints[i] ^ prints[j]).count("1") <= max_bits and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=120)) for _ in range(12)]
    texts = ["", None, "one", "One", "one two three", "one two three four", "a b c d e"]
    for t in base:
        words = t.split()
        texts.append(t)
        for _ in range(6):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(500 - i, t, 1, "y") for i, t in enumerate(texts)]
    prints = [simhash_by_hand(t) for _, t, *_ in rows]
    group = components_by_hand(prints, 4)
    smallest = {}
    for (doc_id, *_), g in zip(rows, group, strict=True):
        smallest[g] = min(doc_id, smallest.get(g, doc_id))
    want = sorted((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == want
    assert len(set(group)) < len(rows) - 20  # near copies do hang together


def test_dense_list_yields_a_spanning_forest():
    bits = np.array([1 << (i % 3) | i % 2 for i in range(400)], np.uint64)
    assert len(links_in_list(bits, np.zeros(400, np.int64), 4)) == 399


def test_jobs_cover_all_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert jobs.exact_copies(spark, folder).count() == n
    assert jobs.simhash_groups(spark, folder).count() == n
