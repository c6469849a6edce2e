"""Stream-frequency queries over a folder of tables.

:class:`StreamStats` derives everything for a set of lines and valid settings in one
place: items, in-range items, exact frequencies, both sketches, estimates, heavy
hitters and the report. The frequency table, sketch coordinates and estimates feed
several statistics each, so they are written once to the checkpoint folder when
first used; setting-sized results (lengths, k-th frequencies, sketch cells within
the broadcast bound) are held as local relations. With ``cutoffs`` it keeps, per setting, only the batches up
to its admission cut-off (see :func:`admitted_batches`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.partitioning import at_least_cores
from trisketch.functions.joins import MAX_BROADCAST_ROWS, broadcast_bounded, join_small
from trisketch.functions.stats import exclusive_running_sum
from trisketch.operators import frequency, sketch
from trisketch.plans.settings import valid_stream_settings
from trisketch.sources.item_text import (dedupe_stream_lines, invalid_stream_tokens, line_token_counts,
                                         parse_items)
from trisketch.session import materialize, pin_small
from trisketch.tables import read_table

SETTING = "setting_id"


def batch_sizes(lines: DataFrame) -> DataFrame:
    """Rows per (stream, batch_time): the size of every non-empty micro-batch."""
    return lines.groupBy("stream_id", "batch_time").agg(F.count("*").alias("lines"))


def admitted_batches(sizes: DataFrame, settings: DataFrame) -> DataFrame:
    """Batches admitted per setting: those whose earlier batches total less than stop_after.

    ``sizes`` holds (stream_id, batch_time, lines); the batch that reaches the
    threshold is admitted whole, and nothing after it.
    """
    per_setting = join_small(sizes, settings.select(SETTING, "stream_id", "stop_after"), "stream_id")
    ranked = exclusive_running_sum(per_setting, [SETTING], "batch_time", "lines", "lines_before")
    keep = F.col("stop_after").isNull() | (F.col("lines_before") < F.col("stop_after"))
    return ranked.where(keep).select(SETTING, "batch_time", "lines", "lines_before")


def cutoffs_of(admitted: DataFrame, settings: DataFrame) -> DataFrame:
    """Last admitted batch_time per setting (NULL when none is admitted)."""
    last = admitted.groupBy(SETTING).agg(F.max("batch_time").alias("cutoff"))
    return settings.select(SETTING).join(last, SETTING, "left")


class StreamStats:
    """All exact and sketched statistics of ``lines`` for the valid ``settings``."""

    def __init__(self, lines: DataFrame, settings: DataFrame, hash_params: DataFrame,
                 cutoffs: DataFrame | None = None):
        self.lines = lines
        self.settings = settings
        self.hash_params = hash_params
        self.cutoffs = cutoffs
        self.n_settings = settings.count()

    def _small(self, df: DataFrame) -> DataFrame:
        return broadcast_bounded(df, self.n_settings)

    def _cut(self, paired: DataFrame) -> DataFrame:
        if self.cutoffs is None:
            return paired
        return (paired.join(self._small(self.cutoffs), SETTING)
                .where(F.col("batch_time") <= F.col("cutoff")).drop("cutoff"))

    @cached_property
    def items(self) -> DataFrame:
        return parse_items(self.lines)

    @cached_property
    def paired(self) -> DataFrame:
        return self._cut(frequency.setting_items(self.items, self.settings, self.n_settings))

    @cached_property
    def in_range(self) -> DataFrame:
        return frequency.filter_range(self.paired)

    @cached_property
    def counted(self) -> DataFrame:
        """Each stream's items counted once for all its settings; by batch where settings stop at different ones."""
        keys = ["stream_id", "item"] if self.cutoffs is None else ["stream_id", "batch_time", "item"]
        once = materialize(self.items.groupBy(*keys).agg(F.count("*").alias("freq")), "stream_histogram")
        return self._cut(frequency.setting_items(once, self.settings, self.n_settings))

    @cached_property
    def freqs(self) -> DataFrame:
        return materialize(frequency.filter_range(self.counted).groupBy(SETTING, "item").agg(F.sum("freq").alias("freq")),
                           "item_frequencies")

    @cached_property
    def lengths(self) -> DataFrame:
        sizes = batch_sizes(self.lines)
        per_setting = self._cut(join_small(sizes, self.settings.select(SETTING, "stream_id"), "stream_id",
                                           rows=self.n_settings))
        lines = per_setting.groupBy(SETTING).agg(F.sum("lines").alias("lines"))
        inside = F.when(F.col("item").between(F.col("lo"), F.col("hi")), F.col("freq"))
        counts = self.counted.groupBy(SETTING).agg(F.sum("freq").alias("items"), F.sum(inside).alias("in_range"))
        zero = F.lit(0).cast("long")
        return pin_small(self.settings.select(SETTING).join(lines, SETTING, "left").join(counts, SETTING, "left")
                         .select(SETTING, F.coalesce("lines", zero).alias("lines"),
                                 F.coalesce("items", zero).alias("items"),
                                 F.coalesce("in_range", zero).alias("in_range")))

    @cached_property
    def rows(self) -> DataFrame:
        return sketch.sketch_rows(self.settings, self.hash_params)

    def coordinates_of(self, items: DataFrame) -> DataFrame:
        """Bucket and sign of ``items`` (setting_id, item, freq) in every row of their setting."""
        return sketch.sketch_coordinates(items, self.rows, self.rows_bound)

    @cached_property
    def coords(self) -> DataFrame:
        return self.coordinates_of(self.freqs)

    @cached_property
    def rows_bound(self) -> int:
        return int(self.settings.agg(F.sum(F.col("depth").cast("long"))).first()[0] or 0)

    @cached_property
    def cells_bound(self) -> int:
        return sketch.cell_bound(self.settings)

    @cached_property
    def cells(self) -> DataFrame:
        """Both sketches, one row per cell with ``signed`` and ``unsigned`` counters."""
        return materialize(sketch.both_sketches(self.coords), "sketch_cells")

    @cached_property
    def signed(self) -> DataFrame:
        return self.cells.select(*sketch.CELL, F.col("signed").alias("counter"))

    @cached_property
    def unsigned(self) -> DataFrame:
        return self.cells.select(*sketch.CELL, F.col("unsigned").alias("counter"))

    def estimates_of(self, items: DataFrame) -> DataFrame:
        """Both estimates of the given (setting_id, item, freq) rows."""
        return sketch.both_estimates(self.coordinates_of(items), self.cells, self.cells_bound)

    @cached_property
    def estimates(self) -> DataFrame:
        return self.estimates_of(self.freqs)

    @cached_property
    def cs_estimates(self) -> DataFrame:
        return self.estimates.select(SETTING, "item", F.col("cs_estimate").alias("estimate"))

    @cached_property
    def cm_estimates(self) -> DataFrame:
        return self.estimates.select(SETTING, "item", F.col("cm_estimate").alias("estimate"))

    @cached_property
    def distinct(self) -> DataFrame:
        return frequency.distinct_items(self.freqs, self.settings)

    @cached_property
    def f2(self) -> DataFrame:
        return frequency.exact_f2(self.freqs, self.lengths)

    @cached_property
    def kth(self) -> DataFrame:
        return pin_small(frequency.kth_frequency(self.freqs, self.settings, self.n_settings))

    @cached_property
    def hitters(self) -> DataFrame:
        return frequency.heavy_hitters(self.freqs, self.kth, self.n_settings)

    def hitter_errors(self) -> DataFrame:
        """Heavy hitters per setting with the mean relative error of both sketches."""
        est = self.estimates_of(self.hitters)
        joined = self.hitters.join(est, [SETTING, "item"])
        f = F.col("freq").cast("double")
        return joined.groupBy(SETTING).agg(
            F.count("*").alias("hitters"),
            F.avg(F.abs(f - F.col("cs_estimate").cast("double")) / f).alias("cs_error"),
            F.avg(F.abs(f - F.col("cm_estimate").cast("double")) / f).alias("cm_error"))

    def errors(self) -> DataFrame:
        return self.hitter_errors()

    def top(self) -> DataFrame:
        top = frequency.top_items(self.freqs, self.settings, self.kth, self.n_settings)
        est = self.estimates_of(top.select(SETTING, "item", "freq"))
        return (top.join(est, [SETTING, "item"], "left")
                .select(SETTING, "rank", "item", "freq", "cs_estimate", "cm_estimate"))

    def report(self) -> DataFrame:
        """One statistics row per setting."""
        cs_err = self.hitter_errors().select(SETTING, F.col("cs_error").alias("avg_error"))
        f2e = sketch.f2_from_estimates(self.cs_estimates, self.lengths)
        return (self.settings.select(SETTING, "depth", "width", "lo", "hi", "top_k")
                .join(self.lengths.select(SETTING, "lines", "in_range"), SETTING, "left")
                .join(self.distinct, SETTING, "left").join(cs_err, SETTING, "left")
                .join(self.f2.select(SETTING, "f2_normalised"), SETTING, "left").join(f2e, SETTING, "left")
                .select(SETTING, "depth", "width", "lo", "hi", "top_k", "lines", "in_range", "distinct_items",
                        "avg_error", "f2_normalised", "f2_estimate_normalised"))

    def count_min_report(self) -> DataFrame:
        """Lengths, distinct items, exact F2, Count-Min cell F2 and Count-Min error per setting."""
        cm_err = self.hitter_errors().select(SETTING, "cm_error")
        cells = sketch.f2_from_cells(self.unsigned, self.settings)
        return (self.lengths.join(self.distinct, SETTING, "left").join(self.f2.select(SETTING, "f2"), SETTING, "left")
                .join(cells, SETTING, "left").join(cm_err, SETTING, "left")
                .select(SETTING, "lines", "items", "in_range", "distinct_items", "f2", "f2_cells", "cm_error"))


class StreamTables:
    """The stream tables of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = at_least_cores(read_table(spark, folder, "stream_lines"))
        self.hash_params = read_table(spark, folder, "hash_params")
        self.stream_settings = read_table(spark, folder, "stream_settings")
        self._valid = None

    def valid_settings(self) -> DataFrame:
        if self._valid is None:
            self._valid = pin_small(valid_stream_settings(self.stream_settings, self.hash_params))
        return self._valid

    def stats(self, lines: DataFrame | None = None) -> StreamStats:
        return StreamStats(self.lines if lines is None else lines, self.valid_settings(), self.hash_params)

    def admitted(self) -> DataFrame:
        return admitted_batches(batch_sizes(self.lines), self.valid_settings())

    def admitted_stats(self) -> StreamStats:
        settings = self.valid_settings()
        return StreamStats(self.lines, settings, self.hash_params, cutoffs_of(self.admitted(), settings))


def items_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every in-range item occurrence of every valid stream setting."""
    return StreamTables(spark, folder).stats().in_range.select(SETTING, "seq", "batch_time", "pos", "item")


def stream_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, valid items and in-range items per valid stream setting."""
    return StreamTables(spark, folder).stats().lengths


def item_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact frequency of every distinct in-range item per valid setting."""
    return StreamTables(spark, folder).stats().freqs


def distinct_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct in-range items per valid setting."""
    return StreamTables(spark, folder).stats().distinct


def exact_second_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Exact F2, raw and normalised by in_range squared, per valid setting."""
    return StreamTables(spark, folder).stats().f2


def kth_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The top_k-th largest exact frequency per valid setting."""
    return StreamTables(spark, folder).stats().kth


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose exact frequency reaches the k-th largest, ties included."""
    return StreamTables(spark, folder).stats().hitters


def top_items_with_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The top_k items per setting with their true frequency and both sketch estimates."""
    return StreamTables(spark, folder).stats().top()


def frequencies_once_per_sent_line(spark: SparkSession, folder: str) -> DataFrame:
    """Exact in-range frequencies counting each sent line once despite redelivery."""
    tables = StreamTables(spark, folder)
    once = dedupe_stream_lines(tables.lines).drop("deliveries")
    return tables.stats(once).freqs


def typed_stream_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid token of every stream line as a 64-bit item with its position."""
    return parse_items(read_table(spark, folder, "stream_lines"))


def quarantined_stream_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid token of every stream line, verbatim, with its position."""
    return invalid_stream_tokens(read_table(spark, folder, "stream_lines"))


def sent_lines_once(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest delivery of every sent line with its number of deliveries."""
    return dedupe_stream_lines(read_table(spark, folder, "stream_lines"))


def stream_line_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: line quality and redelivery counts."""
    lines = read_table(spark, folder, "stream_lines")
    counted = line_token_counts(lines)
    quality = counted.groupBy("stream_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("n_tokens") == 0).alias("blank_lines"),
        F.count_if((F.col("n_tokens") > 0) & (F.col("n_items") == 0)).alias("junk_lines"),
        F.count_if(F.col("n_items") >= 2).alias("multi_item_lines"),
        F.sum(F.col("n_tokens") - F.col("n_items")).cast("long").alias("invalid_tokens"),
        F.count_if(F.col("sent_at").isNull()).alias("sent_at_missing"))
    sent = lines.select("stream_id", "seq").distinct().groupBy("stream_id").agg(F.count("*").alias("sent_lines"))
    return (quality.join(sent, "stream_id")
            .select("stream_id", "lines", "blank_lines", "junk_lines", "multi_item_lines", "invalid_tokens",
                    "sent_lines", (F.col("lines") - F.col("sent_lines")).alias("redelivered"), "sent_at_missing"))


def batch_item_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Item frequencies per stream and one-second batch, the unit of the running state."""
    items = parse_items(read_table(spark, folder, "stream_lines"))
    return items.groupBy("stream_id", "batch_time", "item").agg(F.count("*").alias("freq"))


def sketch_coordinate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket and sign of every distinct in-range item in every sketch row."""
    return StreamTables(spark, folder).stats().coords.select(SETTING, "item", "j", "bucket", "sign")


def count_sketch_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Signed Count Sketch cells of every valid setting."""
    return StreamTables(spark, folder).stats().signed


def count_min_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count-Min cells of every valid setting."""
    return StreamTables(spark, folder).stats().unsigned


def count_sketch_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Count Sketch estimate (median over rows) of every distinct in-range item."""
    return StreamTables(spark, folder).stats().cs_estimates


def count_min_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Count-Min estimate (minimum over rows) of every distinct in-range item."""
    return StreamTables(spark, folder).stats().cm_estimates


def second_moment_from_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared Count Sketch estimates over in_range squared."""
    s = StreamTables(spark, folder).stats()
    return sketch.f2_from_estimates(s.cs_estimates, s.lengths)


def second_moment_from_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared Count-Min counters over all rows and buckets."""
    s = StreamTables(spark, folder).stats()
    return sketch.f2_from_cells(s.unsigned, s.settings)


def second_moment_row_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median over sketch rows of the sum of squared signed counters."""
    s = StreamTables(spark, folder).stats()
    return sketch.f2_row_median(s.signed, s.rows)


def heavy_hitter_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean relative error of both sketches over each setting's heavy hitters."""
    return StreamTables(spark, folder).stats().errors()


def admitted_batch_table(spark: SparkSession, folder: str) -> DataFrame:
    """Batches each valid setting admits before its stop threshold, with the lines before them."""
    return StreamTables(spark, folder).admitted()


def admitted_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """One statistics row per valid setting over its admitted batches."""
    return StreamTables(spark, folder).admitted_stats().report()


__all__ = ["StreamStats", "StreamTables", "admitted_batches", "batch_sizes", "cutoffs_of", "MAX_BROADCAST_ROWS"]
