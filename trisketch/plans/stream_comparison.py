"""Comparisons between streams, and between periods of one stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash, sign_hash
from trisketch.functions.joins import broadcast_bounded, join_small
from trisketch.functions.ranking import top_rows
from trisketch.functions.stats import small_group_median
from trisketch.operators import sketch
from trisketch.plans.stream_queries import StreamTables
from trisketch.session import materialize
from trisketch.sources.item_text import parse_items

SETTING = "setting_id"
PERIOD_SECONDS = 600


def join_sizes(items: DataFrame, streams: DataFrame, settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    """shared_items, join_size and estimate for each setting's stream and every other one in ``streams``.

    ``items`` is (stream_id, item, freq). Every stream is counted once, and both sketches are built
    from those counts: a cell holds its counter for each stream, and the product of two streams'
    sketches is added up cell by cell.
    """
    many = settings.count()
    others = F.broadcast(streams.select(F.col("stream_id").alias("other_stream_id")))  # one row a stream
    pairs = settings.select(SETTING, "stream_id").join(others, F.col("stream_id") != F.col("other_stream_id"))
    other = items.select(F.col("stream_id").alias("other_stream_id"), "item", F.col("freq").alias("other_freq"))
    both = items.join(other, "item").where("stream_id != other_stream_id")
    inside = F.col("item").between(F.col("lo"), F.col("hi"))
    wide = F.col("freq").cast("decimal(19,0)") * F.col("other_freq").cast("decimal(19,0)")
    exact = (join_small(both, settings.select(SETTING, "stream_id", "lo", "hi"), "stream_id", rows=many).where(inside)
             .groupBy(SETTING, "other_stream_id").agg(F.count("*").alias("shared_items"), F.sum(wide).cast("decimal(38,0)").alias("join_size")))

    # Each setting's hash rows take in all streams, so its own counters and the others' lie in the same cells.
    rows = sketch.sketch_rows(settings, hash_params).join(settings.select(SETTING, F.col("stream_id").alias("own"), "lo", "hi"), SETTING)
    rows = materialize(rows, "sketch_rows")
    placed = items.join(broadcast_bounded(rows, 16 * many), inside)
    cells = placed.groupBy(SETTING, "own", "j", affine_hash(F.col("item"), F.col("a"), F.col("b"), F.col("width")).alias("bucket"), "stream_id").agg(
        F.sum(sign_hash(F.col("item"), F.col("ga"), F.col("gb")).cast("long") * F.col("freq")).alias("counter"))
    cells = materialize(cells, "stream_cells")
    mine = cells.where("stream_id = own").select(SETTING, "j", "bucket", F.col("counter").alias("mine"))
    theirs = cells.where("stream_id != own").select(SETTING, "j", "bucket", F.col("stream_id").alias("other_stream_id"), "counter")
    product = F.col("mine").cast("decimal(19,0)") * F.col("counter").cast("decimal(19,0)")
    sums = theirs.join(mine, [SETTING, "j", "bucket"]).groupBy(SETTING, "other_stream_id", "j").agg(F.sum(product).cast("double").alias("product"))
    every = pairs.join(rows.select(SETTING, "j"), SETTING).join(sums, [SETTING, "other_stream_id", "j"], "left")
    estimate = every.groupBy(SETTING, "other_stream_id").agg(small_group_median(F.coalesce("product", F.lit(0.0))).alias("estimate"))
    zero = F.lit(0).cast("long")
    return (pairs.join(exact, [SETTING, "other_stream_id"], "left").join(estimate, [SETTING, "other_stream_id"])
            .select(SETTING, "other_stream_id", F.coalesce("shared_items", zero).alias("shared_items"),
                    F.coalesce("join_size", zero.cast("decimal(38,0)")).alias("join_size"), "estimate"))


def period_changes(lines: DataFrame, settings: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The top_k items of each setting whose frequency changed most from one period of ``seconds`` to the next.

    Periods start at multiples of ``seconds`` since 1970 (UTC). Two neighbouring periods are compared if the stream has lines in both.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("batch_time") / seconds) * seconds)
    next_start = F.col("period_start") + F.expr(f"make_dt_interval(0, 0, 0, {seconds})")
    counts = materialize(parse_items(lines).groupBy("stream_id", start.alias("period_start"), "item").agg(F.count("*").alias("freq")), "period_counts")
    seen = lines.select("stream_id", start.alias("period_start")).distinct()
    compared = seen.join(seen.select("stream_id", next_start.alias("period_start")), ["stream_id", "period_start"])
    zero = F.lit(0).cast("long")
    both = (counts.select("stream_id", "period_start", "item", "freq", zero.alias("previous_freq"))
            .union(counts.select("stream_id", next_start, "item", zero, "freq"))
            .groupBy("stream_id", "period_start", "item").agg(F.sum("freq").alias("freq"), F.sum("previous_freq").alias("previous_freq"))
            .where("freq != previous_freq"))
    changed = join_small(both, compared, ["stream_id", "period_start"])
    paired = (join_small(changed, settings.select(SETTING, "stream_id", "lo", "hi", "top_k"), "stream_id").where(F.col("item").between(F.col("lo"), F.col("hi")))
              .select(SETTING, "period_start", "item", "freq", "previous_freq", "top_k", F.abs(F.col("freq") - F.col("previous_freq")).alias("change")))
    return top_rows(paired, [SETTING, "period_start"], "change", "item", "top_k").select(SETTING, "period_start", "rank", "item", "freq", "previous_freq")


def stream_join_size(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly two streams share items: the size of their join on the item, exact and from their sketches."""
    tables = StreamTables(spark, folder)
    items = materialize(parse_items(tables.lines).groupBy("stream_id", "item").agg(F.count("*").alias("freq")), "stream_histogram")
    return join_sizes(items, tables.lines.select("stream_id").distinct(), tables.valid_settings(), tables.hash_params)


def trending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose frequency rose or fell most from one ten-minute period of a stream to the next."""
    tables = StreamTables(spark, folder)
    return period_changes(tables.lines, tables.valid_settings())
