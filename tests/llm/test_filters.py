"""Toxicity, benchmark leaks, source mixing and the pipeline on small made-up tables."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earlyalert.llm import jobs
from earlyalert.llm.decontamination import BenchmarkIndex, benchmark_leaks
from earlyalert.llm.mixing import close_gap, fit_lengths, mix
from earlyalert.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


# The texts with words of abuse are made up for the test.
def test_disguised_words_are_found_and_exceptions_are_not():
    lexicon = Lexicon({"idiot": 5.0, "trash": 5.0}, curve=(-4.0, 3.0, 0.0))
    plain = lexicon.score("you idiot go away now")
    assert plain > 0.5
    assert lexicon.score("you 1D10T go away now") == plain
    assert lexicon.score("you іdiоt go away now") == plain  # Cyrillic i and o
    assert lexicon.score("put it in the trash can please") < 0.1
    assert lexicon.score("you idiot go away now " + "quiet words follow here " * 200) < plain
    assert lexicon.score(None) == lexicon.score("") == lexicon.score(" \n") < 0.1
    assert fold("A-b_c 4x") == " a b c ax "


def test_toxicity_on_held_out_documents(spark):
    folder = data("sf0.1")
    scored = jobs.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = scored.where("held_out").toPandas()
    assert held["score"].between(0, 1).all()
    toxic, clean = held[held["toxic"] == 1], held[held["toxic"] == 0]
    assert toxic["predicted"].mean() > 0.9
    assert clean["predicted"].mean() < 0.01


def test_lexicon_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert learn_lexicon(none).score("anything") < 0.1
    toxic = spark.createDataFrame([(i, "you clown", 1) for i in range(9)], none.schema)
    assert learn_lexicon(toxic).score("anything") < 0.1
    clean = spark.createDataFrame([(1, "fine words", 0), (2, None, 0), (3, "x", None)], none.schema)
    lexicon = learn_lexicon(clean)
    assert [0 <= r[0] <= 1 for r in clean.select(toxicity(F.col("text"), lexicon)).collect()] == [True] * 3


def test_wand_returns_all_items_above_the_threshold():
    rng = random.Random(1)
    items = [(i, rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 30)), []) for i in range(300)]
    index = BenchmarkIndex(items)
    for _ in range(40):
        query = set(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12))
        scores = {}
        for w in query & index.postings.keys():
            for number, x in zip(*index.postings[w], strict=True):
                scores[number] = scores.get(number, 0) + x
        want = {n for n, s in scores.items() if s >= 0.6}
        assert {n for n, _ in index.search(query, 0.6)} == want


def test_leaks(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("bcdfgaeiou", k=6))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(30)]
    filler = [" ".join(word() for _ in range(400)) for _ in range(20)]
    changed = items[4][1].split()
    changed[8] = "other"
    half = " ".join(items[5][1].split()[:6])
    rows = [(1, f"{filler[0]} {items[2][1].upper()}, {filler[1]}"), (2, filler[2]), (3, " ".join(changed)), (4, half),
            (5, None), (6, ""), (None, items[7][1]), (8, f"{items[2][1]}\n{items[3][1]}"), (9, filler[3] * 20 + " " + items[9][1])]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (77, None), (78, ""), (79, filler[0][:20])], "item_id long, text string")
    want = {(1, 2), (3, 4), (None, 7), (8, 2), (8, 3), (9, 9)}
    for block_items in (50_000, 7):
        got = benchmark_leaks(docs, bench, block_items=block_items).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert benchmark_leaks(docs, bench.limit(0)).collect() == []
    assert benchmark_leaks(docs.limit(0), bench).collect() == []


def test_scores_do_not_depend_on_index_blocks(spark):
    rng = random.Random(5)
    items = [" ".join(f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(rng.randint(8, 40))) for _ in range(30)]
    texts = [f"before {t} after" for t in items] + [" ".join(t.split()[:-2]) for t in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    whole, parts = (
        sorted(map(tuple, benchmark_leaks(docs, benchmark, min_overlap=0.5, block_items=n).collect())) for n in (100, 7)
    )
    assert len(whole) >= 30 and [r[:2] for r in parts] == [r[:2] for r in whole]
    assert all(a == pytest.approx(b) for a, b in zip(parts, whole, strict=True))


def test_close_gap_equals_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(2, 30), 3)))
        counts = np.array([rng.randint(0, 4) for _ in lengths])
        gap = rng.randint(0, 90)
        sums = {sum(n * k for n, k in zip(lengths, ks, strict=True))
                for ks in itertools.product(*(range(c + 1) for c in counts))}
        chosen = close_gap(lengths, counts, gap)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= gap)
        assert all(k <= counts[list(lengths).index(n)] for n, k in chosen.items())


def test_fit_lengths_meets_large_budgets():
    rng = np.random.default_rng(3)
    lengths = np.unique(rng.integers(1, 5000, 900))
    counts = rng.integers(1, 10**6, len(lengths))
    total = int((lengths * counts).sum())
    for budget in (total // 3, total * 9 // 10 + 1, 12_345, total, total * 2, 0):
        taken = fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert abs(int((taken * lengths).sum()) - min(budget, total)) <= 1


def targets_by_hand(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in capped) for s in sizes if s not in capped}
        over = {s for s, t in share.items() if t > 2 * sizes[s]}
        if not over:
            return share | {s: 2.0 * sizes[s] for s in capped}
        capped |= over


def test_mix(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), rng.choice(["b", "a", "Z", None, "é", "hot", "hot", "hot"]), 7)
            for i in range(900)]
    rows += [(2000, None, "a", 1), (2001, " ", "empty", 1), (2002, "x " * 3_000, "hot", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)
    got = mix(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix(docs.repartition(7)).collect()))
    source = {r[0]: r[2] for r in rows}
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    sizes = {}
    for doc_id, s in source.items():
        sizes[s] = sizes.get(s, 0) + size[doc_id]
    want, taken = targets_by_hand(sizes), dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[s])
        assert r.target == pytest.approx(want[s])
        assert 0 <= r.taken <= 2 * r.size
        taken[s] += r.taken
    for s in sizes:
        assert taken[s] == pytest.approx(want[s], abs=2)
    assert mix(docs.limit(0)).collect() == []


def test_pipeline(spark):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, data("sf0.01"))
        assert after.columns == docs.columns, name
        assert 0.7 * kept.count() < after.count() < kept.count()
        kept = after
    mixed = corpus_pipeline.run(spark, data("sf0.01"))
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.select("doc_id").distinct().join(kept, "doc_id", "left_anti").count() == 0


ODD_SCHEMA = "doc_id long, text string, source string, lang string, copy string, _row_key int, size int, kept string"


@pytest.fixture
def odd_folder(spark, tmp_path):
    """A folder without labels or benchmark items, and documents with repeated and null ids."""
    prose = lambda n: " ".join(f"word{n * i % 97} of {i}" for i in range(1, 40))
    texts = [(1, prose(3)), (1, prose(3)), (1, prose(5)), (None, prose(7)), (None, prose(3)), (2, None), (3, ""), (4, prose(11)), (4, prose(11))]
    docs = spark.createDataFrame([(i, t, "s", "en", "x", 1, 1, "y") for i, t in texts], ODD_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_tell_rows_with_equal_or_no_ids_apart(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    after = {name: stage(spark, docs, odd_folder) for name, stage in corpus_pipeline.STAGES}
    assert all(t.columns[: len(docs.columns)] == docs.columns for t in after.values())
    assert after["toxicity"].count() == after["decontamination"].count() == 9
    different = sorted({r.text or "" for r in docs.collect()})
    assert sorted(r.text or "" for r in after["exact dedup"].collect()) == different
    assert len({r.text for r in after["near dedup"].collect()}) == after["near dedup"].count()
    mixed = after["mixing"].groupBy("doc_id", "text").count().collect()
    assert after["mixing"].columns[-1] == "copy_"
    assert mixed and all(r["count"] <= 4 for r in mixed)  # at most two copies of each of two equal rows


def test_benchmark_item_leaves_rows_without_id(spark, odd_folder, tmp_path):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    item = docs.where("doc_id is null").first().text
    folder = str(tmp_path / "leaky")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()
    assert len(left) < 9 and item not in {r.text for r in left}


def test_pipeline_on_irregular_and_empty_tables(spark, odd_folder):
    assert corpus_pipeline.run(spark, odd_folder).count() > 0
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, odd_folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
