"""Splits, samples and folds: disjoint, complete, stable under repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripfare.operators import sampling
from tripfare.plans import analysis


def test_split_is_complete_disjoint_and_near_80_percent(spark, sf_mid):
    rows = analysis.model_table(spark, sf_mid)
    split = sampling.split_train_test(rows)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    total = rows.count()
    assert set(counts) == {"train", "test"} and sum(counts.values()) == total
    assert abs(counts["train"] / total - 0.8) < 0.015


def test_split_does_not_depend_on_partitioning(spark, sf_small):
    rows = analysis.model_table(spark, sf_small)
    a = sampling.split_train_test(rows.repartition(1))
    b = sampling.split_train_test(rows.repartition(7, "pickup_time"))
    key = rows.columns + ["split"]
    assert a.groupBy(*key).count().exceptAll(b.groupBy(*key).count()).count() == 0


def test_sample_is_a_sub_multiset_near_10_percent(spark, sf_mid):
    rows = analysis.model_table(spark, sf_mid)
    sample = sampling.sample_rows(rows, 0.1, 1)
    assert sample.exceptAll(rows).count() == 0
    share = sample.count() / rows.count()
    assert 0.09 <= share <= 0.11


def test_folds_cover_every_row_once(spark, sf_small):
    rows = analysis.model_table(spark, sf_small)
    folds = sampling.assign_folds(rows, 5, 1)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and sum(sizes) == rows.count()
    assert folds.where(F.col("fold").isNull() | (F.col("fold") < 0) | (F.col("fold") > 4)).count() == 0
