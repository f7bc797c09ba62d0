"""Secrets in texts, told apart from widely copied examples by who owns them.

Patterns find three kinds of secrets.  Long opaque tokens are further
candidates: most are harmless, and what tells them apart is the corpus as a
whole.  Every candidate value is hashed and counted over the distinct owners it
occurs with.  A value that many owners share is a copied example; any other one
in varied characters looks like a live credential, however often its owners
repeat it.  A text that was copied as a whole does not make its opaque tokens
examples, so for them equal texts count once.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.session import store

# Value patterns by kind, in the order in which equal positions are listed.
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Digits, upper and lower case letters all occur in an opaque token.
OPAQUE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
    r"[A-Za-z0-9+/_=-]{24,}"
)
KINDS = ("assign", "access", "hex", "opaque")

# Shortest value after a keyword.
ASSIGN_VALUE = 6
# A value is a copied example from so many owners on.
SHARED_OWNERS = 3


def matches(text: Column, pattern: str, groups: int = 0) -> Column:
    """All leftmost non-overlapping matches: array of (gap, size, value).

    ``gap`` counts the characters since the match before.  Each text between
    matches is captured together with the match that ends it; ``\\G`` ties it to
    the end of the match before, so the search stays linear.  ``groups`` is 1 if
    the pattern has a group for the value, else the whole match is it.
    """
    flags = "(?i)" if pattern.startswith("(?i)") else ""
    spread = f"{flags}\\G((?s:.*?))({pattern.removeprefix('(?i)')})"
    parts = [F.regexp_extract_all(text, F.lit(spread), F.lit(g)) for g in (1, 2, 2 + groups)]
    return F.transform(
        F.arrays_zip(*[p.alias(n) for p, n in zip(parts, ("before", "found", "value"), strict=True)]),
        lambda m: F.struct(
            F.length(m["before"]).alias("gap"), F.length(m["found"]).alias("size"), m["value"].alias("value")
        ),
    )


def placed(found: Column, order: int) -> Column:
    """Turn gaps into positions: array of (start, kind number, end, value)."""
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    return F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda so_far, m: F.struct(
            (so_far["at"] + m["gap"] + m["size"]).alias("at"),
            F.array_append(
                so_far["spans"],
                F.struct(
                    (so_far["at"] + m["gap"]).alias("start"), F.lit(order).alias("kind"),
                    (so_far["at"] + m["gap"] + m["size"]).alias("end"), m["value"].alias("value"),
                ),
            ).alias("spans"),
        ),
        lambda done: done["spans"],
    )


def candidates(text: Column) -> Column:
    """Base findings and opaque tokens of one text, by start and kind."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")

    def of(pattern: str, order: int, groups: int = 0) -> Column:
        # most texts have no match, and looking for one is cheaper than cutting the text up
        return F.when(text.rlike(pattern), placed(matches(text, pattern, groups), order)).otherwise(none)

    assign = F.filter(of(ASSIGN, 0, 1), lambda s: F.length(s["value"]) >= ASSIGN_VALUE)
    return F.array_sort(F.concat(assign, of(ACCESS, 1), of(HEX, 2), of(OPAQUE, 3)))


def beside_base(found: Column) -> Column:
    """Findings without the opaque tokens that overlap one of the three patterns."""
    return F.filter(
        found,
        lambda s: (s["kind"] < 3)
        | ~F.exists(found, lambda b: (b["kind"] < 3) & (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ","
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    shared_owners: int = SHARED_OWNERS,
) -> DataFrame:
    """Secrets of every row, with how their values are spread over the corpus.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_shared,
    n_live).  ``spans`` lists all findings as kind:start:end in code points, end
    exclusive: those of the three patterns, and opaque tokens that fewer than
    ``shared_owners`` owners use, where equal texts count as one text of one
    owner.  ``n_shared`` findings of the three patterns have values that at least
    ``shared_owners`` owners use, as examples do; the other ``n_live`` spans look
    live.  Null counts as empty text, a null owner as an owner of its own.  Every
    input row gives one row, whether or not its id repeats.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(owner_column).cast("string").alias("owner"),
        F.xxhash64(text_column).alias("text"),
        candidates(F.coalesce(text_column, F.lit(""))).alias("found"),
    )
    hashes = F.transform(
        beside_base(F.col("found")), lambda s: F.struct(s["start"], s["kind"], s["end"], F.sha2(s["value"], 256).alias("hash"))
    )
    hashed = store(rows.withColumn("found", hashes), "secrets")  # texts are searched once
    uses = hashed.select(F.explode(F.array_distinct("found.hash")).alias("hash"), "text", "owner")
    # equal texts have one origin, whoever holds copies
    origins = uses.groupBy("hash", "text").agg(F.min("owner").alias("owner"))
    spread = (
        uses.select("hash", "owner", F.lit(False).alias("origin"))
        .union(origins.select("hash", "owner", F.lit(True))).distinct()
        .groupBy("hash").agg(F.count_if(~F.col("origin")).alias("owners"), F.count_if("origin").alias("origins"))
    )
    some = hashed.where(F.size("found") > 0)
    judged = (
        some.withColumn("group", F.struct("doc_id", "owner", "found"))
        .select("group", F.explode(F.array_distinct("found.hash")).alias("hash")).distinct()
        .join(spread, "hash")
        .groupBy("group").agg(
            F.collect_set(F.when(F.col("origins") < shared_owners, F.col("hash"))).alias("live"),
            F.collect_set(F.when(F.col("owners") >= shared_owners, F.col("hash"))).alias("shared"),
        )
    )
    return reduce(DataFrame.unionByName, [_report(hashed.where(F.size("found") == 0)), _report(some, judged)])


def _report(rows: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Counts and digests of rows without (first form) or with findings."""
    no_hash = F.expr("cast(array() as array<string>)")
    if judged is None:
        rows = rows.withColumns({"live": no_hash, "shared": no_hash})
    else:
        key = F.struct("doc_id", "owner", "found")
        rows = rows.withColumn("group", key).join(judged, "group")
    base = F.filter("found", lambda s: s["kind"] < 3)
    spans = F.filter("found", lambda s: (s["kind"] < 3) | F.array_contains(F.col("live"), s["hash"]))
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    n_shared = F.size(F.filter(base, lambda s: F.array_contains(F.col("shared"), s["hash"]))).cast("long")
    return rows.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"),
        n_shared.alias("n_shared"), (F.size(spans) - n_shared).alias("n_live"),
    )
