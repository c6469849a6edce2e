"""Aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def small_group_median(x: Column) -> Column:
    """Exact median of a group, averaging the two middle values for an even count.

    Sorts the group's values in one array, so use it only where a group is small by
    construction (one value per sketch row or per run, at most a few dozen).
    """
    values = F.sort_array(F.collect_list(x.cast("double")))
    n = F.size(values)
    low = F.element_at(values, ((n + 1) / 2).cast("int"))
    high = F.element_at(values, (n / 2).cast("int") + 1)
    return (low + high) / F.lit(2.0)


def exclusive_running_sum(df: DataFrame, part: list[str], order_col: str, value: str, out: str,
                          block_seconds: int = 3600) -> DataFrame:
    """Add ``out`` = sum of ``value`` over earlier rows of the same ``part`` in ``order_col`` order.

    A prefix sum in two levels, so no task sees a whole partition: totals per time
    block (an hour by default) get a running sum over the blocks, and each block
    adds its own running sum inside. ``order_col`` is a timestamp, unique per part.
    """
    block = F.floor(F.unix_seconds(F.col(order_col)) / F.lit(block_seconds)).alias("_block")
    staged = df.withColumn("_block", block)
    totals = staged.groupBy(*part, "_block").agg(F.sum(value).alias("_block_total"))
    earlier_blocks = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_block_total").over(earlier_blocks), F.lit(0)))
    earlier_rows = (Window.partitionBy(*part, "_block").orderBy(order_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    inside = staged.withColumn("_inside", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
    return (inside.join(offsets.select(*part, "_block", "_offset"), part + ["_block"])
            .withColumn(out, (F.col("_offset") + F.col("_inside")).cast("long"))
            .drop("_block", "_offset", "_inside"))
