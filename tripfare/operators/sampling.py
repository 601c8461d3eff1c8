"""Deterministic pseudo-random splits, samples and folds.

Membership is decided per row from a seeded 64-bit hash of the row's key
columns (all columns by default), mapped to a uniform number in [0, 1).
Unlike ``randomSplit``/``sample``, the decision does not depend on how the
input is partitioned or ordered, so a task recomputed after an executor is
lost gives exactly the same rows, train and test stay disjoint and complete,
and no sort or shuffle is needed.  Different purposes use different tags, so
the split, the tuning sample and the folds are independent of each other.
Repeated identical rows share a fate, which leaves every row's chance equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def unit_hash(df: DataFrame, tag: str, seed: int, key: Sequence[str] | None = None) -> Column:
    """A uniform number in [0, 1) derived from the row's key and ``(tag, seed)``."""
    cols = [F.col(c) for c in (key or df.columns)]
    h = F.xxhash64(F.lit(f"{tag}:{seed}"), *cols)
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / float(_BUCKETS)


def split_train_test(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 1,
    key: Sequence[str] | None = None,
    labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Every row plus ``split``: ``labels[0]`` with share ``weights[0]``, else ``labels[1]``."""
    share = weights[0] / float(weights[0] + weights[1])
    u = unit_hash(df, "split", seed, key)
    return df.withColumn("split", F.when(u < share, labels[0]).otherwise(labels[1]))


def sample_rows(
    df: DataFrame, fraction: float = 0.1, seed: int = 1, key: Sequence[str] | None = None
) -> DataFrame:
    """About ``fraction`` of the rows, without replacement."""
    return df.where(unit_hash(df, "sample", seed, key) < fraction)


def split_holdout(
    df: DataFrame, test_size: float = 0.2, seed: int = 24, key: Sequence[str] | None = None
) -> DataFrame:
    """The live-pricing split: ``split`` is 'test' for about ``test_size`` of rows."""
    return split_train_test(df, (1.0 - test_size, test_size), seed, key)


def assign_folds(
    df: DataFrame, folds: int = 5, seed: int = 1, key: Sequence[str] | None = None, name: str = "fold"
) -> DataFrame:
    """Every row plus an int fold number in ``[0, folds)`` of about equal size."""
    u = unit_hash(df, "fold", seed, key)
    return df.withColumn(name, F.least(F.floor(u * folds), F.lit(folds - 1)).cast("int"))
