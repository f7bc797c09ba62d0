"""Connected components on shapes that are hard for label propagation."""

from __future__ import annotations

import random

from earlyalert.operators import components


def result(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in components.connected_components(df).collect()}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    kept = components.store
    monkeypatch.setattr(components, "store", lambda df, name: rounds.append(name) or kept(df, name))
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    got = result(spark, list(zip(ids, ids[1:], strict=False)))
    assert got == {i: 0 for i in range(1, 1000)}
    assert rounds.count("components") < 20


def test_stars_loops_nulls_and_repeats(spark):
    edges = [(5, i) for i in range(6, 300)] + [(1, 1), (2, 3), (3, 2), (2, 3), (None, 4), (4, None)]
    got = result(spark, edges)
    assert {k for k, v in got.items() if v == 5} >= set(range(6, 300))
    assert got[3] == 2 and 1 not in got and 4 not in got


def test_neighbours_of_one_node_are_split_over_tasks(spark):
    """Half of all edges start at one node; in a shuffle join their partition is cut up."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        edges = spark.range(100_000, numPartitions=8).selectExpr("if(id % 2 = 0, -1, id) as a", "id * 7919 % 1000003 as b")
        joined = components._star(edges)
        assert len(joined.collect()) == 100_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_no_edges(spark):
    assert result(spark, []) == {}
