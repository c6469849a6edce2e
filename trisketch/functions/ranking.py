"""Ranks within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.joins import join_small
from trisketch.session import materialize


def ranked_rows(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """``df`` with ``rank``, the 1-based place of a row in its group by ``order`` (which should leave no ties).

    Rows are range-partitioned by group and order and ranked inside their partition; the rows of
    the group in earlier partitions are added from a table of at most one row a partition and group.
    """
    placed = materialize(df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = placed.groupBy("_part", *by).agg(F.count("*").alias("_rows"))
    before = counts.select("_part", *by, (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"))
    local = F.row_number().over(Window.partitionBy("_part", *by).orderBy(*order))
    return (placed.withColumn("_local", local).join(before, ["_part", *by])
            .withColumn("rank", (F.col("_before") + F.col("_local")).cast("int")).drop("_part", "_before", "_local"))


def top_rows(df: DataFrame, by: list[str], value: str, tie: str, limit: str) -> DataFrame:
    """The first ``limit`` rows of each group by descending ``value``, then ascending ``tie``, with ``rank``.

    ``limit`` is a column with one value a group. The smallest value that can still be among them is
    read off the histogram of values, so only rows from there on are ranked.
    """
    many = df.groupBy(*by, limit, value).agg(F.count("*").alias("_n"))
    reach = F.sum("_n").over(Window.partitionBy(*by).orderBy(F.desc(value)))
    least = (many.withColumn("_reach", reach).groupBy(*by)
             .agg(F.coalesce(F.max(F.when(F.col("_reach") >= F.col(limit), F.col(value))), F.min(value)).alias("_least")))
    kept = join_small(df, least, by).where(F.col(value) >= F.col("_least")).drop("_least")
    return ranked_rows(kept, by, [F.desc(value), F.asc(tie)]).where(F.col("rank") <= F.col(limit))
