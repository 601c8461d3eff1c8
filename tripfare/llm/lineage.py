"""Durable intermediate results, so that a lost executor costs no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripfare.session import work_root


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    root = work_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    stored = df.checkpoint(eager=True)
    # Shuffle files stay on the executors' disks until the driver's JVM collects what refers to them.
    context._jvm.System.gc()
    return stored
