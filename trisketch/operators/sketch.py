"""Count Sketch and Count-Min over exact item frequencies.

Both sketches are linear, so they are built from the exact histogram (one update per
distinct item and row, weighted by its frequency) rather than one update per
occurrence; the result is the same and the heavy item costs one row. A sketch
holds at most depth * width cells per setting, so it is broadcast for the estimate
lookups when the settings' total cell count is within the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash, sign_hash
from trisketch.functions.joins import broadcast_bounded
from trisketch.functions.stats import small_group_median

SETTING = "setting_id"
CELL = [SETTING, "j", "bucket"]


def sketch_rows(settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Hash rows j = 0..depth-1 of each setting's family, with the setting's width."""
    rows = settings.select(SETTING, "family_id", "depth", "width").join(hash_params, "family_id")
    return (rows.where(F.col("j") < F.col("depth"))
            .select(SETTING, "j", "width", "a", "b", "ga", "gb").dropDuplicates([SETTING, "j"]))


def cell_bound(settings: DataFrame) -> int:
    """Upper bound on the cells of all sketches of ``settings`` (sum of depth * width)."""
    total = settings.agg(F.sum(F.col("depth").cast("long") * F.col("width").cast("long"))).first()[0]
    return int(total or 0)


def sketch_coordinates(freqs: DataFrame, rows: DataFrame, row_bound: int) -> DataFrame:
    """Bucket and sign of every distinct item in every row of its setting, with its frequency.

    ``row_bound`` bounds the rows of ``rows`` (at most 16 per setting).
    """
    joined = freqs.join(broadcast_bounded(rows, row_bound), SETTING)
    return joined.select(SETTING, "item", "j", affine_hash(F.col("item"), F.col("a"), F.col("b"), F.col("width")).alias("bucket"),
                         sign_hash(F.col("item"), F.col("ga"), F.col("gb")).alias("sign"), "freq")


def count_sketch(coords: DataFrame) -> DataFrame:
    """Signed cells: sum of sign * freq per (setting, row, bucket); cancelled cells keep a 0 row."""
    return coords.groupBy(*CELL).agg(F.sum(F.col("sign").cast("long") * F.col("freq")).alias("counter"))


def count_min(coords: DataFrame) -> DataFrame:
    """Unsigned cells: sum of freq per (setting, row, bucket)."""
    return coords.groupBy(*CELL).agg(F.sum("freq").alias("counter"))


def _lookup(coords: DataFrame, cells: DataFrame, cells_bound: int) -> DataFrame:
    return coords.join(broadcast_bounded(cells, cells_bound), CELL, "left").withColumn(
        "counter", F.coalesce(F.col("counter"), F.lit(0).cast("long")))


def count_sketch_estimate(coords: DataFrame, cells: DataFrame, cells_bound: int) -> DataFrame:
    """Median over rows of sign * cell; may be negative or end in .5."""
    looked = _lookup(coords, cells, cells_bound)
    return looked.groupBy(SETTING, "item").agg(
        small_group_median(F.col("sign") * F.col("counter")).alias("estimate"))


def count_min_estimate(coords: DataFrame, cells: DataFrame, cells_bound: int) -> DataFrame:
    """Minimum over rows of the item's cell; never below its true frequency."""
    looked = _lookup(coords, cells, cells_bound)
    return looked.groupBy(SETTING, "item").agg(F.min("counter").alias("estimate"))


def f2_from_estimates(estimates: DataFrame, lengths: DataFrame) -> DataFrame:
    """Sum of squared Count Sketch estimates over the distinct items, divided by in_range squared."""
    sums = estimates.groupBy(SETTING).agg(F.sum(F.col("estimate") * F.col("estimate")).alias("_sq"))
    n = F.col("in_range").cast("double")
    return (lengths.select(SETTING, "in_range").join(sums, SETTING, "left")
            .select(SETTING, F.when(F.col("in_range") > 0, F.coalesce("_sq", F.lit(0.0)) / (n * n))
                    .alias("f2_estimate_normalised")))


def f2_from_cells(cells: DataFrame, settings: DataFrame) -> DataFrame:
    """Sum of squared counters over all rows and buckets, as an exact DECIMAL(38,0)."""
    wide = F.col("counter").cast("decimal(38,0)")
    sums = cells.groupBy(SETTING).agg(F.sum(wide * wide).cast("decimal(38,0)").alias("f2_cells"))
    return (settings.select(SETTING).join(sums, SETTING, "left")
            .select(SETTING, F.coalesce("f2_cells", F.lit(0).cast("decimal(38,0)")).alias("f2_cells")))


def f2_row_median(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Median over rows j of the sum of squared signed counters (rows without cells count 0)."""
    wide = F.col("counter").cast("decimal(38,0)")
    per_row = cells.groupBy(SETTING, "j").agg(F.sum(wide * wide).cast("double").alias("s"))
    filled = (rows.select(SETTING, "j").join(per_row, [SETTING, "j"], "left")
              .withColumn("s", F.coalesce("s", F.lit(0.0))))
    return filled.groupBy(SETTING).agg(small_group_median(F.col("s")).alias("f2_median"))


def tag_cells(signed: DataFrame, unsigned: DataFrame) -> DataFrame:
    """Both sketches in one frame with ``kind`` 'signed' or 'unsigned'."""
    return (signed.select(SETTING, F.lit("signed").alias("kind"), "j", "bucket", "counter")
            .unionByName(unsigned.select(SETTING, F.lit("unsigned").alias("kind"), "j", "bucket", "counter")))


def both_sketches(coords: DataFrame) -> DataFrame:
    """Signed and unsigned counters of every cell in one aggregation (``signed``, ``unsigned``)."""
    return coords.groupBy(*CELL).agg(F.sum(F.col("sign").cast("long") * F.col("freq")).alias("signed"),
                                      F.sum("freq").alias("unsigned"))


def both_estimates(coords: DataFrame, cells: DataFrame, cells_bound: int) -> DataFrame:
    """Count Sketch (median of signed) and Count-Min (min of unsigned) estimates in one pass.

    ``coords`` may cover any subset of items (all of them, heavy hitters, a top list),
    so callers estimate only the items they report.
    """
    looked = coords.join(broadcast_bounded(cells, cells_bound), CELL, "left")
    signed = F.coalesce(F.col("signed"), F.lit(0).cast("long"))
    unsigned = F.coalesce(F.col("unsigned"), F.lit(0).cast("long"))
    return looked.groupBy(SETTING, "item").agg(small_group_median(F.col("sign") * signed).alias("cs_estimate"),
                                               F.min(unsigned).alias("cm_estimate"))
