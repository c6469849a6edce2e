"""Streaming results that are final once no later line can change them: time windows, sessions.

A micro-batch is reduced to rows, merged with the rows that are still open, and rows that no line
can change any more are moved out of the state. How late a line may be is a rule on the line alone
(its arrival against its own sending time), so what counts never depends on other lines. The state is
emptied by the newest arrival seen; should older arrivals follow, their rows are merged when the
result is read.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.partitioning import at_least_cores
from trisketch.sources.item_text import parse_items
from trisketch.streaming.runner import EpochBudget, run_foreach_batch
from trisketch.streaming.storage import EpochStore, VersionedTable

LATENESS = timedelta(minutes=10)
MINUTE = timedelta(minutes=1)
WINDOWS = "stream_id INT, window_start TIMESTAMP, item BIGINT, freq BIGINT"
SESSIONS = "stream_id INT, item BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, freq BIGINT"


def run_with_open_rows(spark: SparkSession, stream: DataFrame, folder: str, schema: str, reduced: Callable[[DataFrame], DataFrame],
                       merged: Callable[[DataFrame], DataFrame], last_change: Column, budget: int | None = None) -> DataFrame:
    """Reduce each micro-batch with ``reduced``, merge rows with ``merged``, and return all of them after the last batch.

    A row is final once the newest arrival is later than its ``last_change``. Each epoch's state is
    a version built from the one before, so an epoch that runs again gives the same rows.
    """
    store, spend = EpochStore(spark, folder), EpochBudget(budget)
    state, clock = VersionedTable(spark, f"{folder}/open", schema), VersionedTable(spark, f"{folder}/clock", "newest TIMESTAMP")

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        batch = at_least_cores(batch)
        clock.commit(epoch, clock.before(epoch).union(batch.select("batch_time")).agg(F.max("newest").alias("newest")).coalesce(1))
        newest = F.lit(clock.at(epoch).first()[0]).cast("timestamp")
        rows = merged(state.before(epoch).unionByName(reduced(batch))).withColumn("final", F.coalesce(last_change < newest, F.lit(False))).persist()
        store.write("final", rows.where("final").drop("final"), epoch)
        state.commit(epoch, rows.where("not final").drop("final"))
        store.commit(epoch)
        rows.unpersist()

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    return merged(store.read("final", schema).drop("epoch").unionByName(state.current()))


def window_frequencies(spark: SparkSession, stream: DataFrame, folder: str, budget: int | None = None) -> DataFrame:
    """Occurrences of each item per stream and whole minute of sending time.

    A line counts in the minute it was sent in, unless that minute ended ten minutes or more before the line arrived.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 60) * 60)

    def reduced(batch: DataFrame) -> DataFrame:
        timely = batch.withColumn("window_start", start).where(F.col("window_start") + MINUTE > F.col("batch_time") - LATENESS)
        return parse_items(timely, ["stream_id", "window_start"]).groupBy("stream_id", "window_start", "item").agg(F.count("*").alias("freq"))

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("stream_id", "window_start", "item").agg(F.sum("freq").alias("freq"))
    return run_with_open_rows(spark, stream, folder, WINDOWS, reduced, merged, F.col("window_start") + MINUTE + LATENESS, budget)


def _joined(rows: DataFrame, by: list[str], gap: timedelta) -> DataFrame:
    """Join sessions of the same ``by`` that lie no more than ``gap`` apart."""
    earlier = Window.partitionBy(*by).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("_opens", F.coalesce(F.col("session_start") > reached + gap, F.lit(True)).cast("int"))
    return (opened.withColumn("_n", F.sum("_opens").over(earlier)).groupBy(*by, "_n")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("freq").alias("freq")))


def item_sessions(spark: SparkSession, stream: DataFrame, folder: str, gap: timedelta = MINUTE, budget: int | None = None) -> DataFrame:
    """Bursts of each item per stream: occurrences sent no more than ``gap`` after the one before.

    Lines without a sending time, and those that arrived more than ten minutes after it, don't count.
    An item's occurrences are joined within each hour first and then across hours, so no task gets
    all occurrences of a frequent item.
    """
    by = ["stream_id", "item"]

    def reduced(batch: DataFrame) -> DataFrame:
        timely = batch.where(F.col("batch_time") <= F.col("sent_at") + LATENESS)
        return (parse_items(timely, ["stream_id", "sent_at"]).groupBy("stream_id", "item", "sent_at").agg(F.count("*").alias("freq"))
                .select(*by, F.col("sent_at").alias("session_start"), F.col("sent_at").alias("session_end"), "freq"))

    def merged(rows: DataFrame) -> DataFrame:
        hours = rows.withColumn("_hour", F.floor(F.unix_seconds("session_start") / 3600))
        return _joined(_joined(hours, [*by, "_hour"], gap), by, gap).select(*by, "session_start", "session_end", "freq")
    return run_with_open_rows(spark, stream, folder, SESSIONS, reduced, merged, F.col("session_end") + gap + LATENESS, budget)
