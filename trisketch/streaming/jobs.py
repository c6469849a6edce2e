"""Structured Streaming jobs over item lines.

Every job reads a stream of (seq, stream_id, batch_time, sent_at, line) rows. A
logical batch is the rows of a stream sharing a ``batch_time``; a Spark micro-batch
may carry several of them, so every output is keyed by ``batch_time`` and sums
correctly whichever way rows fall into micro-batches. State lives in the run folder
(the checkpoint and the per-epoch tables of :mod:`trisketch.streaming.storage`), so a
stopped run resumes without losing or repeating a batch.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash, sign_hash
from trisketch.functions.joins import broadcast_bounded, join_small
from trisketch.functions.parsing import strict_long
from trisketch.functions.partitioning import at_least_cores
from trisketch.operators import frequency, sketch
from trisketch.plans.stream_queries import StreamStats, admitted_batches, batch_sizes, cutoffs_of
from trisketch.sources.item_text import invalid_stream_tokens, parse_items, tokens
from trisketch.results import replace_partitions
from trisketch.streaming.runner import EpochBudget, run_foreach_batch
from trisketch.session import materialize, pin_small
from trisketch.streaming.storage import EpochStore, VersionedTable, guard_parameters

SETTING = "setting_id"
LEDGER = "stream_id INT, batch_time TIMESTAMP, lines BIGINT"
HISTOGRAM = "stream_id INT, batch_time TIMESTAMP, item BIGINT, freq BIGINT"


def _static(df: DataFrame) -> DataFrame:
    """A settings-sized side of a join: broadcast if its size allows, else shuffled."""
    return broadcast_bounded(df, df.count())


def _latest(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Last emitted value of every key across epochs of an update-mode sink."""
    last = F.max_by(F.struct(*values), "epoch")
    return changes.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _item_values(line):
    """Array of the valid item values of a line."""
    return F.transform(F.filter(tokens(line), lambda t: strict_long(t).isNotNull()), lambda t: strict_long(t))


# ---------------------------------------------------------------- landing and ledgers

SEEN = "stream_id INT, newest TIMESTAMP, lines BIGINT, older BIGINT"


class ThresholdWatch:
    """Lines seen per stream, merged once per epoch, and whether every setting's threshold is reached.

    The newest batch of a stream may go on in the next epoch, so it counts only once a later
    one has begun: the batch that reaches the threshold is always read whole. Sources must
    deliver a stream's batches in order of time for that.

    The totals are a versioned table with one row per stream, so checking them costs
    the same at the first epoch and the millionth.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: DataFrame):
        self.totals = VersionedTable(spark, f"{folder}/_seen", SEEN)
        self.thresholds = settings.select(SETTING, "stream_id", "stop_after")
        self.stop = threading.Event()

    def add(self, epoch: int, sizes: DataFrame) -> None:
        fresh = sizes.select("stream_id", F.col("batch_time").alias("newest"), "lines", F.lit(0).cast("long").alias("older"))
        batches = (self.totals.before(epoch).unionByName(fresh).groupBy("stream_id", "newest")
                   .agg(F.sum("lines").alias("lines"), F.sum("older").alias("older")))
        last = F.max_by("lines", "newest")
        merged = batches.groupBy("stream_id").agg(
            F.max("newest").alias("newest"), last.alias("lines"), (F.sum("older") + F.sum("lines") - last).alias("older"))
        self.totals.commit(epoch, merged)

    def check(self) -> None:
        pending = (self.thresholds.join(self.totals.current(), "stream_id", "left")
                   .where(F.col("stop_after").isNull() | (F.coalesce("older", F.lit(0)) < F.col("stop_after"))))
        if pending.isEmpty():
            self.stop.set()


def land_stream(stream: DataFrame, landing: str, checkpoint: str) -> None:
    """Write every row unchanged to parquet; the file sink's log makes it exactly once."""
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(landing))
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def record_batch_sizes(spark: SparkSession, stream: DataFrame, folder: str,
                       budget: int | None = None) -> DataFrame:
    """One ledger row per (stream, batch_time) and epoch; returns the size of every batch."""
    store = EpochStore(spark, folder)
    spend = EpochBudget(budget)

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        store.write("ledger", batch_sizes(batch), epoch)
        store.commit(epoch)

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    ledger = store.read("ledger", LEDGER)
    return ledger.groupBy("stream_id", "batch_time").agg(F.sum("lines").alias("lines"))


def take_until(spark: SparkSession, stream: DataFrame, settings: DataFrame, folder: str) -> DataFrame:
    """Admit whole batches per setting until its stop threshold, stopping the stream once all are reached."""
    store = EpochStore(spark, folder)
    guard_parameters(spark, folder, settings.select(SETTING, "stream_id", "stop_after"))
    watch = ThresholdWatch(spark, folder, settings)

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write("ledger", batch_sizes(batch), epoch)
        watch.add(epoch, store.read_epoch("ledger", epoch))
        store.commit(epoch)
        watch.check()

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint", stop=watch.stop)
    sizes = store.read("ledger", LEDGER).groupBy("stream_id", "batch_time").agg(F.sum("lines").alias("lines"))
    return admitted_batches(sizes, settings)


# ---------------------------------------------------------------- stateful aggregations

def _update_sink(store: EpochStore, name: str, spend: EpochBudget):
    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        store.write(name, batch, epoch)
        store.commit(epoch)
    return handle


def running_lengths(spark: SparkSession, stream: DataFrame, settings: DataFrame, folder: str,
                    budget: int | None = None) -> DataFrame:
    """Cumulative lines, items and in-range items per setting, kept in the state store."""
    guard_parameters(spark, folder, settings.select(SETTING, "stream_id", "lo", "hi"))
    # A line is parsed once, whatever the number of settings of its stream.
    ranges = settings.groupBy("stream_id").agg(F.collect_list(F.struct(SETTING, "lo", "hi")).alias("ranges"))
    parsed = stream.select("stream_id", _item_values(F.col("line")).alias("values")).join(_static(ranges), "stream_id")
    inside = F.transform("ranges", lambda r: F.struct(r[SETTING].alias(SETTING), F.size(F.filter("values", lambda x: x.between(r["lo"], r["hi"]))).alias("inside")))
    counts = parsed.select(F.size("values").alias("items"), F.inline(inside)).groupBy(SETTING).agg(
        F.count("*").alias("lines"), F.sum("items").alias("items"), F.sum("inside").alias("in_range"))
    store = EpochStore(spark, folder)
    run_foreach_batch(counts, _update_sink(store, "changes", EpochBudget(budget)), f"{folder}/_checkpoint",
                      output_mode="update")
    changes = store.read("changes", "setting_id BIGINT, lines BIGINT, items BIGINT, in_range BIGINT")
    latest = _latest(changes, [SETTING], ["lines", "items", "in_range"])
    zero = F.lit(0).cast("long")
    return (settings.select(SETTING).join(latest, SETTING, "left")
            .select(SETTING, *[F.coalesce(c, zero).cast("long").alias(c) for c in ("lines", "items", "in_range")]))


def running_frequencies(spark: SparkSession, stream: DataFrame, settings: DataFrame, folder: str,
                        budget: int | None = None) -> DataFrame:
    """Cumulative exact histogram of in-range items per setting.

    The state counts each stream once for all its settings; each epoch emits its changed items.
    """
    guard_parameters(spark, folder, settings.select(SETTING, "stream_id", "lo", "hi"))
    counts = parse_items(stream).groupBy("stream_id", "item").agg(F.count("*").alias("freq"))
    store = EpochStore(spark, folder)
    run_foreach_batch(counts, _update_sink(store, "changes", EpochBudget(budget)), f"{folder}/_checkpoint",
                      output_mode="update")
    latest = _latest(store.read("changes", "stream_id INT, item BIGINT, freq BIGINT"), ["stream_id", "item"], ["freq"])
    return frequency.filter_range(frequency.setting_items(latest, settings)).select(SETTING, "item", "freq")


def _sketch_parameters(settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    rows = sketch.sketch_rows(settings, hash_params)
    return settings.select(SETTING, "stream_id", "lo", "hi").join(rows, SETTING)


def running_sketch(spark: SparkSession, stream: DataFrame, settings: DataFrame, hash_params: DataFrame,
                   folder: str, budget: int | None = None) -> DataFrame:
    """Cumulative signed and unsigned sketches; the state holds at most depth * width cells per setting and kind."""
    params = _sketch_parameters(settings, hash_params)
    guard_parameters(spark, folder, params)
    items = parse_items(stream)
    placed = frequency.filter_range(items.join(_static(params), "stream_id"))
    bucket = affine_hash(F.col("item"), F.col("a"), F.col("b"), F.col("width"))
    sign = sign_hash(F.col("item"), F.col("ga"), F.col("gb"))
    cells = placed.select(SETTING, "j", bucket.alias("bucket"), sign.alias("sign")).groupBy(SETTING, "j", "bucket").agg(
        F.sum("sign").alias("signed"), F.count("*").alias("unsigned"))
    store = EpochStore(spark, folder)
    run_foreach_batch(cells, _update_sink(store, "changes", EpochBudget(budget)), f"{folder}/_checkpoint",
                      output_mode="update")
    changes = store.read("changes", "setting_id BIGINT, j INT, bucket INT, signed BIGINT, unsigned BIGINT")
    latest = _latest(changes, [SETTING, "j", "bucket"], ["signed", "unsigned"])
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("counter")) for kind in ("signed", "unsigned")]
    return latest.select(SETTING, "j", "bucket", F.inline(F.array(*kinds))).select(SETTING, "kind", "j", "bucket", "counter")


# ---------------------------------------------------------------- merged tables

FREQ_TABLE = "stream_id INT, item BIGINT, freq BIGINT, first_batch TIMESTAMP, last_batch TIMESTAMP"


def upsert_frequency_table(spark: SparkSession, stream: DataFrame, table: str, folder: str,
                           budget: int | None = None) -> DataFrame:
    """Merge each micro-batch's item counts into a stored (stream_id, item) table.

    New keys are inserted and existing keys add their counts. Version N of the table
    is the last committed version before N merged with batch N, so a retried or
    restarted batch is merged exactly once.
    """
    stored = VersionedTable(spark, table, FREQ_TABLE)
    spend = EpochBudget(budget)

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        delta = parse_items(at_least_cores(batch)).groupBy("stream_id", "item").agg(
            F.count("*").alias("freq"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))
        merged = (stored.before(epoch).unionByName(delta).groupBy("stream_id", "item")
                  .agg(F.sum("freq").alias("freq"), F.min("first_batch").alias("first_batch"),
                       F.max("last_batch").alias("last_batch")))
        stored.commit(epoch, merged)

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    return stored.current()


CELLS = "setting_id BIGINT, kind STRING, j INT, bucket INT, counter BIGINT"


def _batch_cells(batch: DataFrame, settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Signed and unsigned cells of every logical batch of a micro-batch."""
    paired = frequency.filter_range(frequency.setting_items(parse_items(batch), settings))
    hist = paired.groupBy(SETTING, "batch_time", "item").agg(F.count("*").alias("freq"))
    rows = sketch.sketch_rows(settings, hash_params)
    coords = hist.join(_static(rows), SETTING).select(
        SETTING, "batch_time", "j", affine_hash(F.col("item"), F.col("a"), F.col("b"), F.col("width")).alias("bucket"),
        sign_hash(F.col("item"), F.col("ga"), F.col("gb")).alias("sign"), "freq")
    signed = coords.groupBy(SETTING, "batch_time", "j", "bucket").agg(
        F.sum(F.col("sign").cast("long") * F.col("freq")).alias("counter")).withColumn("kind", F.lit("signed"))
    unsigned = coords.groupBy(SETTING, "batch_time", "j", "bucket").agg(
        F.sum("freq").alias("counter")).withColumn("kind", F.lit("unsigned"))
    return signed.unionByName(unsigned)


def merge_batch_sketches(spark: SparkSession, stream: DataFrame, settings: DataFrame, hash_params: DataFrame,
                         folder: str, budget: int | None = None) -> DataFrame:
    """Per-batch sketches written per epoch and merged cell by cell into one stored sketch per setting."""
    guard_parameters(spark, folder, _sketch_parameters(settings, hash_params))
    store = EpochStore(spark, folder)
    stored = VersionedTable(spark, f"{folder}/sketch", CELLS)
    spend = EpochBudget(budget)

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        cells = _batch_cells(at_least_cores(batch), settings, hash_params)
        store.write("batch_cells", cells, epoch)
        mine = store.spark.read.parquet(f"{store.path('batch_cells')}/epoch={epoch}")
        merged = (stored.before(epoch).unionByName(mine.select(SETTING, "kind", "j", "bucket", "counter"))
                  .groupBy(SETTING, "kind", "j", "bucket").agg(F.sum("counter").alias("counter")))
        stored.commit(epoch, merged)
        store.commit(epoch)

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    return stored.current()


# ---------------------------------------------------------------- ingest

ACCOUNT = "stream_id INT, batch_time TIMESTAMP, lines BIGINT, items BIGINT, invalid BIGINT"


def ingest_items(spark: SparkSession, stream: DataFrame, folder: str, budget: int | None = None) -> DataFrame:
    """Typed items, quarantined tokens and per-batch accounting, each epoch written once."""
    store = EpochStore(spark, folder)
    spend = EpochBudget(budget)

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        batch = at_least_cores(batch).persist()
        store.write("items", parse_items(batch), epoch)
        store.write("quarantine", invalid_stream_tokens(batch), epoch)
        values = _item_values(F.col("line"))
        n_tokens = F.size(tokens(F.col("line")))
        account = batch.groupBy("stream_id", "batch_time").agg(
            F.count("*").alias("lines"), F.sum(F.size(values)).cast("long").alias("items"),
            F.sum(n_tokens - F.size(values)).cast("long").alias("invalid"))
        store.write("accounts", account, epoch)
        store.commit(epoch)
        batch.unpersist()

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    accounts = store.read("accounts", ACCOUNT)
    return accounts.groupBy("stream_id", "batch_time").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("lines", "items", "invalid")])


# ---------------------------------------------------------------- whole runs

REPORT_COLUMNS = ["setting_id", "depth", "width", "lo", "hi", "top_k", "lines", "in_range", "distinct_items",
                  "avg_error", "f2_normalised", "f2_estimate_normalised"]


class StoredStreamStats(StreamStats):
    """Statistics over stored per-batch histograms instead of raw lines."""

    def __init__(self, settings: DataFrame, hash_params: DataFrame, freqs: DataFrame, lengths: DataFrame):
        self.lines = None
        self.settings = settings
        self.hash_params = hash_params
        self.cutoffs = None
        self.n_settings = settings.count()
        self.__dict__["freqs"] = materialize(freqs, "item_frequencies")
        self.__dict__["lengths"] = pin_small(lengths)


def record_histograms(spark: SparkSession, stream: DataFrame, settings: DataFrame, hash_params: DataFrame,
                      folder: str, use_threshold: bool, budget: int | None = None,
                      quarantine: bool = False, processing_time: str | None = None,
                      stop: threading.Event | None = None) -> tuple[EpochStore, bool]:
    """Write per-batch histograms of every stream and the batch ledger of every epoch; settings come in when results are read.

    With ``use_threshold`` the run stops once every setting's stop_after is reached.
    A live source runs with ``processing_time`` (for example "1 second") until then,
    or until the caller sets ``stop``. Returns the store and whether the run finished
    (False if ``budget`` interrupted it).
    Per epoch the histograms are written first and the ledger and commit
    marker last; a rerun of the epoch overwrites all of them.
    """
    guard_parameters(spark, folder, _sketch_parameters(settings, hash_params).join(
        settings.select(SETTING, "depth", "top_k", "stop_after"), SETTING))
    store = EpochStore(spark, folder)
    spend = EpochBudget(budget)
    watch = ThresholdWatch(spark, folder, settings)
    if stop is not None:
        watch.stop = stop

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        batch = at_least_cores(batch).persist()
        store.write("histograms", parse_items(batch).groupBy("stream_id", "batch_time", "item").agg(F.count("*").alias("freq")), epoch)
        if quarantine:
            store.write("quarantine", invalid_stream_tokens(batch), epoch)
        store.write("ledger", batch_sizes(batch), epoch)
        if use_threshold:
            watch.add(epoch, store.read_epoch("ledger", epoch))
        store.commit(epoch)
        batch.unpersist()
        if use_threshold:
            watch.check()

    finished = run_foreach_batch(stream, handle, f"{folder}/_checkpoint", stop=watch.stop,
                                 processing_time=processing_time)
    return store, finished


def stored_stats(store: EpochStore, settings: DataFrame, hash_params: DataFrame, use_threshold: bool) -> StreamStats:
    """Statistics over the committed batches, cut at each setting's admitted prefix when asked."""
    sizes = store.read("ledger", LEDGER).groupBy("stream_id", "batch_time").agg(F.sum("lines").alias("lines"))
    limits = settings if use_threshold else settings.withColumn("stop_after", F.lit(None).cast("long"))
    admitted = admitted_batches(sizes, limits)
    ranges = pin_small(cutoffs_of(admitted, settings).join(settings.select(SETTING, "stream_id", "lo", "hi"), SETTING))
    hist = join_small(store.read("histograms", HISTOGRAM), ranges, "stream_id").where(F.col("batch_time") <= F.col("cutoff"))
    inside = F.col("item").between(F.col("lo"), F.col("hi"))
    freqs = hist.where(inside).groupBy(SETTING, "item").agg(F.sum("freq").alias("freq"))
    counts = hist.groupBy(SETTING).agg(F.sum("freq").alias("items"), F.sum(F.when(inside, F.col("freq"))).alias("in_range"))
    lines = admitted.groupBy(SETTING).agg(F.sum("lines").alias("lines"))
    zero = F.lit(0).cast("long")
    lengths = (settings.select(SETTING).join(lines, SETTING, "left").join(counts, SETTING, "left")
               .select(SETTING, F.coalesce("lines", zero).alias("lines"), F.coalesce("items", zero).cast("long").alias("items"),
                       F.coalesce("in_range", zero).cast("long").alias("in_range")))
    return StoredStreamStats(settings, hash_params, freqs, lengths)


def stream_sketch_run(spark: SparkSession, stream: DataFrame, settings: DataFrame, hash_params: DataFrame,
                      folder: str, budget: int | None = None, processing_time: str | None = None,
                      stop: threading.Event | None = None) -> DataFrame | None:
    """Whole thresholded sketch run; writes ``report`` and ``top`` tables and returns the report.

    Returns None when ``budget`` interrupted the run before the source was drained.
    """
    store, finished = record_histograms(spark, stream, settings, hash_params, folder, use_threshold=True,
                                        budget=budget, processing_time=processing_time, stop=stop)
    if not finished:
        return None
    stats = stored_stats(store, settings, hash_params, use_threshold=True)
    replace_partitions(stats.top(), f"{folder}/top", SETTING)
    return replace_partitions(stats.report(), f"{folder}/report", SETTING).select(*REPORT_COLUMNS)


COUNT_MIN_COLUMNS = ["setting_id", "lines", "items", "in_range", "distinct_items", "f2", "f2_cells", "cm_error"]


def stream_count_min_run(spark: SparkSession, stream: DataFrame, settings: DataFrame, hash_params: DataFrame,
                         folder: str) -> DataFrame:
    """Whole-stream Count-Min run with token quarantine; writes and returns the report."""
    store, _ = record_histograms(spark, stream, settings, hash_params, folder, use_threshold=False, quarantine=True)
    stats = stored_stats(store, settings, hash_params, use_threshold=False)
    return replace_partitions(stats.count_min_report(), f"{folder}/report", SETTING).select(*COUNT_MIN_COLUMNS)
