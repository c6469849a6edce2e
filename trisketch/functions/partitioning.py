"""Input partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def at_least_cores(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it arrives in fewer partitions.

    A small file or one with few row groups loads into a couple of partitions, which
    would leave CPU-heavy token parsing to a couple of cores. Large inputs already
    come in many partitions and pass through unchanged, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
