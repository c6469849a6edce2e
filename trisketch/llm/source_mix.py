"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot t takes the point frac(t * golden ratio), which is mapped through
the sources' cumulative weights, so any stretch of the mix holds each source in its share. A
source's slots are ranked, its documents are shuffled into one sequence of words (repeated if the
target exceeds it) and cut into as many equal blocks as it has slots; slot k gets block k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.texts import WORD, read_documents
from trisketch.session import materialize

GOLDEN = 0.6180339887498949
WEIGHTS = (5.0, 2.0, 1.0)
BUCKETS = 4096
CELLS = 4096
CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target) from (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of all
    sizes; none gets more than ``most`` times its size, and what that leaves over is shared by
    weight among the others. One row a source, so one task orders them.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int"))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), "n")
    # Sources reach their limit in the order of limit / weight; the level is what a unit of weight gets.
    level = (F.col("total") - F.col("limits_before")) / F.col("weight_from_here")
    return (ordered.withColumns({"weight": weight, "limit": most * F.col("source_size")})
            .withColumns({"total": F.sum("source_size").over(everything),
                          "limits_before": F.sum("limit").over(by_need) - F.col("limit"),
                          "weight_from_here": F.sum("weight").over(everything) - F.sum("weight").over(by_need) + F.col("weight")})
            .withColumn("full", F.col("limit") <= level * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("full"), level)).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def _before(value: str, by: list[str], order: list[str]) -> Column:
    """Sum of ``value`` over the rows before this one."""
    rows = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(rows) - F.col(value)


def laid_out(sized: DataFrame) -> DataFrame:
    """Adds ``at``: the words that come before a document in its source's shuffled sequence.

    Documents are dealt into hashed buckets and the buckets are summed first, so no task orders a
    whole source. The order depends on what documents hold, not on how they were read.
    """
    dealt = sized.withColumns({"bucket": F.pmod(F.xxhash64("draw"), F.lit(BUCKETS)), "shuffled": F.xxhash64("draw", F.lit(1))})
    sums = dealt.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.select("source_key", "bucket", _before("words", ["source_key"], ["bucket"]).alias("base"))
    return (dealt.withColumn("within", _before("size", ["source_key", "bucket"], ["shuffled", "row"]))
            .join(sums, ["source_key", "bucket"])
            .withColumn("at", F.col("base") + F.col("within")).drop("bucket", "shuffled", "base", "within"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The source of each slot, and the slot's rank within its source: (slot, source_key, rank).

    ``targets`` has (source_key, target). A source that no point hits gets one slot after the
    others. Points find their source through cells of [0, 1), and ranks are counted in chunks of
    slots, so a source that owns most of the mix is still spread over all tasks.
    """
    share = F.col("target") / F.sum("target").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = targets.where("target > 0").withColumn("share", share).withColumn("low", _before("share", [], ["source_key"]))
    cells = ends.withColumn("high", F.lead("low", 1, 2.0).over(Window.orderBy("source_key"))).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.least("high", F.lit(1.0)) * CELLS))))
    points = targets.sparkSession.range(slots).withColumn("point", F.col("id") * F.lit(GOLDEN) % 1)
    hits = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
            .where("low <= point and point < high")
            .select(F.col("id").alias("slot"), "source_key", F.expr(f"id div {CHUNK}").alias("chunk")))
    counts = hits.groupBy("source_key", "chunk").agg(F.count("*").alias("n"))
    counts = counts.select("source_key", "chunk", _before("n", ["source_key"], ["chunk"]).alias("base"))
    place = F.row_number().over(Window.partitionBy("source_key", "chunk").orderBy("slot")) - 1
    ranked = hits.withColumn("place", place).join(counts, ["source_key", "chunk"]).select(
        "slot", "source_key", (F.col("base") + F.col("place")).alias("rank"))
    missed = ends.join(counts.select("source_key").distinct(), "source_key", "left_anti")
    return ranked.union(missed.select(
        F.lit(slots) + F.row_number().over(Window.orderBy("source_key")) - 1, "source_key", F.lit(0).cast("long")))


def mix_sources(sized: DataFrame, block_words: int = 2048, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``sized`` (row, source, size, draw): returns (plan, targets).

    ``plan`` has a row for each part of a document in each slot: (slot, row, source, epoch, words),
    slots in training order; epoch counts the repeats of the source. ``targets`` is what
    ``source_targets`` gives. The words taken from a source are its target, rounded down.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
                          .withColumn("source_key", key), "source_targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = materialize(schedule(targets, -(-total // block_words)), "mix_schedule")
    blocks = slots.groupBy("source_key").agg(F.count("*").alias("blocks"))
    aims = targets.join(blocks, "source_key").select("source_key", "source_size", F.floor("target").alias("goal"), "blocks").where("goal > 0")
    wide = "decimal(38, 0)"
    # Block k of a source holds the words from floor(k * goal / blocks) on.
    start = lambda k: F.expr(f"cast({k} as {wide}) * goal div blocks")
    block_of = lambda word: F.expr(f"(cast({word} + 1 as {wide}) * blocks - 1) div goal")
    parts = (laid_out(sized.withColumn("source_key", key)).where("size > 0").join(aims, "source_key")
             .withColumn("epoch", F.explode(F.expr("sequence(0L, (goal - 1) div source_size)")))
             .withColumn("begin", F.expr("epoch * source_size + at")).withColumn("end", F.least(F.expr("begin + size"), "goal"))
             .where("begin < end")
             .withColumn("rank", F.explode(F.sequence(block_of("begin"), block_of("end - 1"))))
             .withColumn("words", F.least("end", start("(rank + 1)")) - F.greatest("begin", start("rank"))))
    plan = parts.join(slots, ["source_key", "rank"]).select("slot", "row", "source", "epoch", F.col("words").cast("long"))
    return plan, targets


def sized_documents(docs: DataFrame, *carried: str) -> DataFrame:
    """Stored table of (row, draw, doc_id, source, size and the ``carried`` columns); size counts words, null texts have none.

    ``row`` tells rows apart; ``draw`` is a hash of doc_id and text that puts them in a random order.
    """
    return materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("draw"), "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *carried), "sized_documents")


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    sized = sized_documents(read_documents(spark, folder))
    plan, targets = mix_sources(sized)
    taken = plan.groupBy("row").agg(F.sum("words").alias("taken"))
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (sized.join(taken, "row", "left").join(known, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
