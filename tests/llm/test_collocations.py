"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from earlyalert.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase int, n int"


def by_hand(docs, min_count, top, covered=80):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    around = defaultdict(int)
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                around[(lang, *words[i : i + k])] = max(around[(lang, *words[i : i + k])], a)
    by_lang = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if 100 * around[(lang, *words)] >= covered * a:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        by_lang[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in by_lang.items() for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])
    )


def made_up(seed, rows):
    draw = random.Random(seed)
    vocabulary = ["New", "york", "City", "the", "of", "é", "Ünd", "a\xa0b", "x|y", "-"] + [f"w{i}" for i in range(20)]
    docs = []
    for i in range(rows):
        words = draw.choices(vocabulary, k=draw.randrange(60))
        for at in range(0, len(words) - 4, 7):
            words[at : at + 3] = ["New", "York", "city"]
        text = "".join(w + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for w in words)
        docs.append((i, text, draw.choice(["en", "en", "de", None, "und"]), 7, 7))
    return docs


def test_phrases_equal_plain_python(spark, monkeypatch):
    docs = made_up(1, 300)
    docs += [docs[0], (None, None, "en", 1, 1), (5, "", "fr", 1, 1), (6, "the the the " * 3000, "en", 1, 1), (7, " ,,. ", "xx", 1, 1)]
    rows = spark.createDataFrame(docs, SCHEMA).repartition(5)
    found = lambda **kw: sorted(map(tuple, C.collocations(rows, **kw).collect()))
    assert found(min_count=4) == by_hand(docs, 4, 2000)
    assert found(min_count=3, top=7) == by_hand(docs, 3, 7)


def test_blocks_and_parts_of_texts_do_not_matter(monkeypatch):
    """Texts cut into small parts and dealt into small blocks keep every phrase."""
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(C, "PART_BYTES", 50)
    monkeypatch.setattr(C.TaskContext, "get", classmethod(lambda cls: type("T", (), {"partitionId": lambda self: 3})()))
    docs = made_up(2, 40)
    batch = pa.record_batch({"lang": [d[2] or "und" for d in docs], "text": [d[1] for d in docs]})
    words = lambda blocks: [
        "." if c < 0 else b["words"][0].as_py()[c] for b in blocks for c in b["codes"][0].as_py()
    ]
    whole = words(list(C._word_blocks([batch])))
    monkeypatch.setattr(C, "BLOCK_WORDS", 100)
    small = list(C._word_blocks([batch]))
    assert words(small) == whole and len(small) > 5
    assert len({b["block"][0].as_py() for b in small}) == len(small)
    assert sum(np.sum(b["counts"][0].as_py()) for b in small) == sum(w != "." for w in whole)


def test_tables_without_frequent_phrases(spark):
    rows = spark.createDataFrame([(1, "once only", "en", 1, 1)], SCHEMA)
    assert C.collocations(rows).collect() == []
    assert C.collocations(rows.limit(0)).collect() == []


def test_long_rows_are_stored_a_few_at_a_time(spark):
    """Writer and reader hold one row group of a table in memory, so it must not have all of its rows."""
    import glob

    import pyarrow.parquet as pq

    from earlyalert.session import Scratch

    scratch = Scratch()
    rows = spark.range(0, 40, 1, 1).selectExpr("id as block", "transform(sequence(1, 300000), i -> xxhash64(id, i)) as codes")
    table = scratch.store(rows, "long-rows", long_rows=True)
    (file,) = glob.glob(table.inputFiles()[0].removeprefix("file:"))
    stored = pq.ParquetFile(file).metadata
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 10
    assert table.count() == 40
    scratch.free(table)


def test_pairs_of_a_block_are_dealt_into_shares_without_loss():
    import numpy as np
    import pyarrow as pa

    codes, phrases = np.array([0, 1, 2, 0, 1, -1, 2, 2], np.int32), np.array([10, 21, 35])
    block = C._relation(4, codes, phrases)
    rows = lambda *share: [tuple(r.values()) for b in C._pairs(*share)([block]) for r in pa.Table.from_batches([b]).to_pylist()]
    assert sorted(rows(0, 2) + rows(1, 2)) == sorted(rows()) == [
        (4, 1, 1, 21, 35), (4, 1, 2, 35, 10), (4, 1, 3, 35, 35), (4, 2, 0, 10, 21)
    ]
    assert rows(0, 2) and rows(1, 2)
