"""Frequent items and quantiles of a stream from summaries of a fixed size that can be merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.joins import broadcast_bounded
from trisketch.functions.partitioning import at_least_cores
from trisketch.operators import frequency
from trisketch.session import materialize
from trisketch.sources.item_text import parse_items
from trisketch.streaming.runner import EpochBudget, run_foreach_batch
from trisketch.streaming.storage import VersionedTable, guard_parameters

SETTING = "setting_id"
COUNTERS = "setting_id BIGINT, item BIGINT, counter BIGINT, missed BIGINT"
SKETCHES = "setting_id BIGINT, sketch BINARY"
KLL_SIZE = 4096


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most ``width`` counters for each setting of a partition, and a row without item that says how much any item may miss."""
    held: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
    for batch in batches:
        settings, widths, items = (batch[c].to_numpy() for c in (SETTING, "width", "item"))
        for setting in np.unique(settings).tolist():
            mine = settings == setting
            known, counters, missed = held.get(setting, (np.empty(0, np.int64), np.empty(0, np.int64), 0))
            fresh, counts = np.unique(items[mine], return_counts=True)
            all_items, place = np.unique(np.concatenate((known, fresh)), return_inverse=True)
            sums = np.zeros(len(all_items), np.int64)
            np.add.at(sums, place, np.concatenate((counters, counts)))
            width = int(widths[mine][0])
            if len(sums) > width:
                cut = int(np.partition(sums, -width - 1)[-width - 1])
                all_items, sums, missed = all_items[sums > cut], sums[sums > cut] - cut, missed + cut
            held[setting] = all_items, sums, missed
    for setting, (items, counters, missed) in held.items():
        n = len(items)
        yield pa.RecordBatch.from_arrays(
            [pa.array([setting] * (n + 1), pa.int64()), pa.array([*items.tolist(), None], pa.int64()), pa.array([*counters.tolist(), 0], pa.int64()),
             pa.array([0] * n + [missed], pa.int64())], [f.split()[0] for f in COUNTERS.split(", ")])


def merge_counters(summaries: DataFrame, settings: DataFrame) -> DataFrame:
    """One summary per setting from any number of them: at most ``width`` items each.

    Counters of an item are added. If more than width are left, all are lowered by the one that comes
    after the width largest, and what is not above zero goes. Each unit of that takes a unit from
    width + 1 counters, so no item misses more than n / (width + 1) of its n occurrences in all.
    """
    summed = materialize(summaries.groupBy(SETTING, "item").agg(F.sum("counter").alias("counter"), F.sum("missed").alias("missed")), "counters")
    counters = summed.where("item is not null")
    # The counter to lower by is found in the histogram of counters, which is far shorter than their list.
    reach = F.sum("n").over(Window.partitionBy(SETTING).orderBy(F.desc("counter")))
    size = settings.count()
    by_value = counters.groupBy(SETTING, "counter").agg(F.count("*").alias("n")).withColumn("reach", reach)
    cuts = (by_value.join(broadcast_bounded(settings.select(SETTING, "width"), size), SETTING).where("reach > width")
            .groupBy(SETTING).agg(F.max("counter").alias("cut")))
    cut = F.coalesce("cut", F.lit(0))
    lowered = summed.join(broadcast_bounded(cuts, size), SETTING, "left")
    return lowered.where(F.col("item").isNull() | (F.col("counter") > cut)).select(
        SETTING, "item", F.when(F.col("item").isNotNull(), F.col("counter") - cut).otherwise(0).alias("counter"),
        F.when(F.col("item").isNull(), F.col("missed") + cut).otherwise(0).alias("missed"))


def _in_range(batch: DataFrame, settings: DataFrame, size: int) -> DataFrame:
    return frequency.filter_range(parse_items(at_least_cores(batch), ["stream_id"]).join(broadcast_bounded(settings, size), "stream_id"))


def bounded_heavy_hitters(spark: SparkSession, stream: DataFrame, settings: DataFrame, folder: str, budget: int | None = None) -> DataFrame:
    """Frequent items of each setting with bounds on their frequency: item, lower, upper.

    Tasks summarise their part of a micro-batch (Misra-Gries), and summaries are merged with the
    stored one, which has at most ``width`` items a setting. Every item with more than n / width of
    the n in-range occurrences is there, and its frequency lies between lower and upper, which are no
    further apart than n / width, whatever the order and cut of the stream.
    """
    params = settings.select(SETTING, "stream_id", "lo", "hi", "width")
    guard_parameters(spark, folder, params)
    stored, spend, size = VersionedTable(spark, f"{folder}/counters", COUNTERS), EpochBudget(budget), params.count()

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        parts = _in_range(batch, params, size).select(SETTING, "width", "item").mapInArrow(_summarise, COUNTERS)
        stored.commit(epoch, merge_counters(stored.before(epoch).unionByName(parts), params))

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    found = stored.current()
    missed = found.where("item is null").select(SETTING, F.col("missed").alias("most"))
    return (found.where("item is not null").join(broadcast_bounded(missed, size), SETTING)
            .select(SETTING, "item", F.col("counter").alias("lower"), (F.col("counter") + F.col("most")).alias("upper")))


def item_quantiles(spark: SparkSession, stream: DataFrame, settings: DataFrame, folder: str, budget: int | None = None) -> DataFrame:
    """Percentiles 1 to 99 of the in-range items of each setting: item, and up_to, how many items are no larger.

    Each setting has one KLL sketch, a sample of the stream that thins out as it grows; sketches of
    micro-batches are merged. At its size ranks are off by less than a tenth of a percent as a rule;
    one percent lies ten standard deviations out.
    """
    params = settings.select(SETTING, "stream_id", "lo", "hi")
    guard_parameters(spark, folder, params)
    stored, spend, size = VersionedTable(spark, f"{folder}/sketches", SKETCHES), EpochBudget(budget), params.count()

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        fresh = _in_range(batch, params, size).groupBy(SETTING).agg(F.kll_sketch_agg_bigint("item", KLL_SIZE).alias("sketch"))
        stored.commit(epoch, stored.before(epoch).unionByName(fresh).groupBy(SETTING).agg(F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch")))

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    # A thousand quantiles, of which every tenth is asked for; up_to is read off how many of them an item reaches.
    steps = F.kll_sketch_get_quantile_bigint("sketch", F.array(*[F.lit(n / 1000) for n in range(1, 1001)]))
    placed = (stored.current().select(SETTING, F.kll_sketch_get_n_bigint("sketch").alias("n"), steps.alias("steps"))
              .withColumn("percent", F.explode(F.sequence(F.lit(1), F.lit(99)))).withColumn("item", F.element_at("steps", F.col("percent") * 10)))
    reached = F.size(F.filter("steps", lambda x: x <= F.col("item")))
    return placed.select(SETTING, "percent", "item", F.round(reached * F.col("n") / 1000).cast("long").alias("up_to"))
