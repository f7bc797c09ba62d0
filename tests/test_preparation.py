"""Laws of the seeded samples and splits, scaling and encodings."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from earlyalert import jobs
from earlyalert.operators import encoding as enc
from earlyalert.operators import sampling as smp
from earlyalert.plans import preparation as prep
from earlyalert.sources.tables import CourseTables


def test_exact_sample_size_and_partition_independence(spark):
    df = spark.range(0, 1005).withColumnRenamed("id", "k")
    a = smp.exact_sample(df, 0.1, 42, ["k"])
    b = smp.exact_sample(df.repartition(7).orderBy(F.desc("k")), 0.1, 42, ["k"])
    ka = sorted(r.k for r in a.collect())
    kb = sorted(r.k for r in b.collect())
    assert len(ka) == round(0.1 * 1005) == 100  # half rounds to even
    assert ka == kb


def test_random_split_exact_test_size(spark):
    df = spark.range(0, 997).withColumnRenamed("id", "k")
    out = smp.random_split(df, 0.2, 42, ["k"])
    assert out.where("split = 'test'").count() == math.ceil(0.2 * 997)
    again = smp.random_split(df.repartition(3), 0.2, 42, ["k"])
    assert sorted(r.k for r in out.where("split='test'").collect()) == sorted(
        r.k for r in again.where("split='test'").collect()
    )


def test_stratified_quotas_largest_remainder(spark):
    rows = [(i, 0) for i in range(16)] + [(100 + i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    out = smp.stratified_split(df, 0.2, 42, ["row_id"])
    test = {r.label: r.n for r in out.where("split='test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert test == {0: 4, 1: 1}


def test_multiset_ids_distinct_for_copies(spark):
    df = spark.createDataFrame([(1, "a")] * 5 + [(2, "b")] * 2, "x int, y string")
    ids = smp.with_multiset_ids(df)
    assert ids.count() == 7
    assert ids.select("row_id").distinct().count() == 7


def test_scaler_uses_training_statistics(spark):
    train = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "x double, c double")
    test = spark.createDataFrame([(5.0, 9.0)], "x double, c double")
    model = enc.fit_scaler(train, ["x", "c"])
    assert [tuple(r) for r in model.transform(train).collect()] == [(-1.0, 0.0), (1.0, 0.0)]
    assert [tuple(r) for r in model.transform(test).collect()] == [(3.0, 2.0)]


def test_one_hot_unseen_is_all_zero(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    vocab = enc.category_levels(train, ["v"])
    out = enc.apply_one_hot(spark.createDataFrame([("z",)], "v string"), vocab)
    assert out.columns == ["v_a", "v_b", "v_c"]
    assert tuple(out.collect()[0]) == (0, 0, 0)


def test_dummies_missing_level_first(spark):
    df = spark.createDataFrame([("a",), ("b",), ("0",)], "v string")
    levels = enc.dummy_levels(df, ["v"])
    assert enc.apply_dummies(df, levels).columns == ["v_a", "v_b"]
    df2 = spark.createDataFrame([("a",), ("b",)], "v string")
    assert enc.apply_dummies(df2, enc.dummy_levels(df2, ["v"])).columns == ["v_b"]


def test_sampled_rows_match_interaction_rows_of_drawn_enrolments(spark, sf001):
    t = CourseTables(spark, sf001)
    drawn = prep.sample_enrolments(t.student_info)
    n_aaa = t.student_info.where("code_module = 'AAA'").count()
    assert drawn.count() == round(0.1 * n_aaa)
    sampled = jobs.sampled_interaction_rows(spark, sf001)
    full = jobs.interaction_rows(spark, sf001).join(
        drawn.select("code_presentation", "id_student"), ["code_presentation", "id_student"], "left_semi"
    )
    cols = sampled.columns
    assert sorted(map(tuple, sampled.collect())) == sorted(map(tuple, full.select(*cols).collect()))


def test_behaviour_split_quotas_and_summary(spark, sf001):
    summary = {r.part: r for r in jobs.dataset_summary(spark, sf001).collect()}
    assert summary["train"].rows + summary["test"].rows == summary["all"].rows
    assert summary["test"].rows == math.ceil(0.2 * summary["all"].rows)
    assert summary["all"].features == 14 or summary["all"].features > 8


def test_standard_scale_train_rows_are_centred(spark, sf001):
    out = jobs.standard_scale(spark, sf001)
    stats = out.where("split = 'train'").agg(F.avg("score"), F.stddev_pop("score")).collect()[0]
    assert abs(stats[0]) < 1e-9
    assert abs(stats[1] - 1.0) < 1e-9 or stats[1] == 0.0


def test_random_split_covers_interaction_rows(spark, sf001):
    split = jobs.random_split(spark, sf001)
    n = jobs.interaction_rows(spark, sf001).count()
    assert split.count() == n
    assert split.select("row_id").distinct().count() == n
    assert split.where("split = 'test'").count() == math.ceil(0.2 * n)


def test_feature_names_follow_the_assembled_vector(spark, sf001):
    """Each name stands where the fitted preprocessing puts that value."""
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    from earlyalert.operators import models as ML
    from earlyalert.plans.features import DEMOGRAPHIC_COLUMNS

    t = CourseTables(spark, sf001)
    rows = prep.profile_split(t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, t.assessments).persist()
    names = [r.feature for r in prep.encoded_feature_names(rows).orderBy("position").collect()]
    numeric = prep.numeric_feature_columns(rows.drop("split"))
    assert names[: len(numeric)] == numeric and len(set(names)) == len(names)
    train = rows.where("split = 'train'")
    fitted = Pipeline(stages=ML.preprocessing_stages(numeric, list(DEMOGRAPHIC_COLUMNS))).fit(train)
    for r in fitted.transform(train).withColumn("v", vector_to_array("features")).limit(20).collect():
        hot = {names[i] for i in range(len(numeric), len(names)) if r.v[i] == 1.0}
        assert len(r.v) == len(names) and hot == {f"{c}_{r[c]}" for c in DEMOGRAPHIC_COLUMNS if r[c] is not None}
