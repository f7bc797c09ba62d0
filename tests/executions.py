"""Physical plans of the queries that some work ran."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def plans_of(spark: SparkSession, work: Callable[[], object]) -> list[str]:
    """Run ``work`` and return the plans that Spark keeps of its queries, oldest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    before = {e.executionId() for e in _kept(store)}
    work()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return [e.physicalPlanDescription() for e in _kept(store) if e.executionId() not in before]


def _kept(store) -> list:
    runs = store.executionsList()
    return [runs.apply(i) for i in range(runs.size())]
