"""Quality measures and the rule cascade against plain Python on small made-up texts."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from earlyalert.llm import jobs
from earlyalert.llm.quality import Rule, first_failure, judge, order_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, _words int"


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    starts = defaultdict(list)
    for i in range(len(words) - 7):
        starts[tuple(words[i : i + 8])].append(i)
    repeated = {i + j for found in starts.values() if len(found) > 1 for i in found for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), failed,
    )


def test_measures_equal_plain_python(spark):
    passage = "one two three four five six seven eight nine ten"
    prose = " ".join(f"wörd{i}" for i in range(60))
    texts = [
        None, "", " \n\t ", "a", prose, "a " * 30, "a " * 8, "a " * 9, f"{passage} and {prose} and {passage}", passage + " " + passage,
        f"{prose}\nsame line\n\nsame line\n same line\n\n", "# * $ % & | < > 😀 " + prose, "x y \x0b z\x0cq\r\nw", "word " * 3 + "x" * 100_000,
        " ".join(str(i % 2000) for i in range(30_000)),
    ]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)] + [(4, prose, "clash", 1), (None, prose, None, None)], SCHEMA)
    rows = judge(docs, docs.limit(3)).collect()
    want = [(i, *by_hand(t)) for i, t in enumerate(texts)] + [(4, *by_hand(prose)), (None, *by_hand(prose))]
    assert sorted(map(str, (tuple(r)[:7] for r in rows))) == sorted(map(str, want))
    assert all(r.kept == (r.failed_rule is None) and not (r.base_failed and r.kept) for r in rows)
    assert judge(docs.limit(0), docs.limit(0)).collect() == []


def test_junk_fails_and_prose_stays(spark):
    prose = " ".join(f"sentence{i} with words" for i in range(20))
    junk = {
        "many symbols": "# $ % & " * 3 + prose[:200], "odd word length": " ".join(f"{i:040d}a" for i in range(30)),
        "repeated lines": "\n".join(["same", "line"] * 5 + [prose[:300]]), "few letters": " ".join(str(i * 7919) for i in range(40)),
        "unfinished lines": "\n".join(f"{i} read more about topic {i * i} here..." for i in range(9)),
    }
    docs = spark.createDataFrame(list(enumerate([prose, *junk.values()])), "doc_id long, text string")
    found = {r.doc_id: r.failed_rule for r in judge(docs, docs).collect()}
    assert found == dict(enumerate([None, *junk]))


def test_order_follows_rejection_and_later_rules_are_skipped(spark):
    rows = spark.range(20_000).withColumn("text", F.lit("some text"))
    never, often = Rule("never", F.col("id") < 0), Rule("often", F.col("id") % 2 == 0)
    assert [r.name for r in order_rules(rows, [never, often])] == ["often", "never"]
    broken = Rule("broken", F.raise_error(F.lit("must not run")).isNotNull())
    assert rows.select(first_failure([Rule("all", F.col("id") >= 0), broken]).alias("f")).distinct().collect()[0].f == "all"


def test_verdict_is_the_same_on_every_run(spark, sf0001):
    first, second = (jobs.quality_rules(spark, sf0001).orderBy("doc_id").collect() for _ in range(2))
    assert first == second and len(first) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
