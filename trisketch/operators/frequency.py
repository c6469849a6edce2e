"""Exact item statistics of the in-range items of each stream setting.

A setting names a stream, an inclusive item range and the sketch size. Items are
joined to their stream's settings with a broadcast of the (checked, small)
settings table, because a stream is a key with few values: a shuffle on it would
put a whole stream in one task. Every aggregation below is keyed by setting and
item, so Spark's partial aggregation absorbs heavy items before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.joins import broadcast_bounded, join_small
from trisketch.functions.ranking import ranked_rows

SETTING = "setting_id"


def setting_items(items: DataFrame, settings: DataFrame, settings_rows: int | None = None) -> DataFrame:
    """Pair every item with each setting of its stream (settings carry ``lo``, ``hi``)."""
    cols = settings.select(SETTING, "stream_id", "lo", "hi")
    return join_small(items, cols, "stream_id", rows=settings_rows)


def filter_range(paired: DataFrame) -> DataFrame:
    """Keep items with lo <= item <= hi, both ends inclusive."""
    return paired.where(F.col("item").between(F.col("lo"), F.col("hi")))


def stream_lengths(lines: DataFrame, items: DataFrame, settings: DataFrame) -> DataFrame:
    """Per setting: lines of its stream, valid items, and items inside the range."""
    per_stream_lines = lines.groupBy("stream_id").agg(F.count("*").alias("lines"))
    paired = setting_items(items, settings)
    per_setting = paired.groupBy(SETTING).agg(
        F.count("*").alias("items"),
        F.count_if(F.col("item").between(F.col("lo"), F.col("hi"))).alias("in_range"))
    zero = F.lit(0).cast("long")
    return (settings.select(SETTING, "stream_id")
            .join(per_stream_lines, "stream_id", "left")
            .join(per_setting, SETTING, "left")
            .select(SETTING, F.coalesce("lines", zero).alias("lines"),
                    F.coalesce("items", zero).alias("items"), F.coalesce("in_range", zero).alias("in_range")))


def item_frequencies(in_range: DataFrame) -> DataFrame:
    """Exact frequency of every distinct in-range item per setting."""
    return in_range.groupBy(SETTING, "item").agg(F.count("*").alias("freq"))


def distinct_items(freqs: DataFrame, settings: DataFrame) -> DataFrame:
    """Distinct in-range items per setting, 0 when none."""
    counts = freqs.groupBy(SETTING).agg(F.count("*").alias("distinct_items"))
    return (settings.select(SETTING).join(counts, SETTING, "left")
            .select(SETTING, F.coalesce("distinct_items", F.lit(0).cast("long")).alias("distinct_items")))


def exact_f2(freqs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Sum of squared frequencies as an exact DECIMAL(38,0), and divided by in_range squared."""
    squares = freqs.groupBy(SETTING).agg(
        F.sum(F.col("freq").cast("decimal(38,0)") * F.col("freq").cast("decimal(38,0)"))
        .cast("decimal(38,0)").alias("f2"))
    n = F.col("in_range").cast("double")
    return (lengths.select(SETTING, "in_range").join(squares, SETTING, "left")
            .select(SETTING, F.coalesce("f2", F.lit(0).cast("decimal(38,0)")).alias("f2"),
                    F.when(F.col("in_range") > 0, F.coalesce("f2", F.lit(0)).cast("double") / (n * n))
                    .alias("f2_normalised")))


def kth_frequency(freqs: DataFrame, settings: DataFrame, settings_rows: int | None = None) -> DataFrame:
    """The top_k-th entry of the descending list of frequencies (the last one if the list is shorter).

    Works on the histogram of frequencies (how many items have each frequency), which
    has at most sqrt(2 * in_range) rows per setting, so the running count never sees
    one row per item.
    """
    by_value = freqs.groupBy(SETTING, "freq").agg(F.count("*").alias("items"))
    order = Window.partitionBy(SETTING).orderBy(F.desc("freq"))
    ranked = by_value.withColumn("reach", F.sum("items").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    k = settings.select(SETTING, "top_k")
    rows = settings.count() if settings_rows is None else settings_rows
    picked = (ranked.join(broadcast_bounded(k, rows), SETTING)
              .groupBy(SETTING)
              .agg(F.max(F.when(F.col("reach") >= F.col("top_k"), F.col("freq"))).alias("_hit"),
                   F.min("freq").alias("_last")))
    kth = picked.select(SETTING, F.coalesce("_hit", "_last").alias("kth"))
    return settings.select(SETTING).join(kth, SETTING, "left")


def heavy_hitters(freqs: DataFrame, kth: DataFrame, settings_rows: int) -> DataFrame:
    """Items whose frequency reaches the k-th largest; ties can give more than top_k rows.

    ``kth`` has one row per setting, so the settings row count bounds it.
    """
    cut = kth.where(F.col("kth").isNotNull())
    return (freqs.join(broadcast_bounded(cut, settings_rows), SETTING).where(F.col("freq") >= F.col("kth"))
            .select(SETTING, "item", "freq"))


def top_items(freqs: DataFrame, settings: DataFrame, kth: DataFrame, settings_rows: int) -> DataFrame:
    """The first min(top_k, distinct) items by frequency descending, then item ascending, with rank.

    Only heavy hitters can rank within top_k. Their ranks are counted over range partitions, so no
    task sorts a whole setting, however large its top_k.
    """
    k = broadcast_bounded(settings.select(SETTING, "top_k"), settings_rows)
    hitters = heavy_hitters(freqs, kth, settings_rows)
    ranked = ranked_rows(hitters, [SETTING], [F.desc("freq"), F.asc("item")]).join(k, SETTING)
    return ranked.where(F.col("rank") <= F.col("top_k")).select(SETTING, "rank", "item", "freq")


def relative_error(hitters: DataFrame, estimates: DataFrame, name: str) -> DataFrame:
    """Mean of |freq - estimate| / freq over the heavy hitters of each setting."""
    joined = hitters.join(estimates, [SETTING, "item"])
    err = F.abs(F.col("freq").cast("double") - F.col("estimate").cast("double")) / F.col("freq").cast("double")
    return joined.groupBy(SETTING).agg(F.count("*").alias("hitters"), F.avg(err).alias(name))
