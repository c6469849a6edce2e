"""Join strategies for lookup tables and skewed keys.

Two situations recur. A small parameter table (settings, hash rows, admitted
batches) is joined to a large one on a key with only a handful of values, so a
shuffle join would put whole streams or graphs in one task: it is broadcast after
its row count has been checked, and salted beyond that. A one-row-per-key lookup
(vertex degree, adjacency) is joined to a large table in which a few keys (hub
vertices) hold a big share of the rows: the hot keys are found from the key counts,
spread over several salts on the large side and replicated on the lookup side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest small table that is broadcast; the row count is checked before every use.
MAX_BROADCAST_ROWS = 200_000
# A key is hot when it holds more than 1/HOT_SHARE_INVERSE of all rows, so fewer
# than HOT_SHARE_INVERSE keys can ever be hot and their list is safe to broadcast.
HOT_SHARE_INVERSE = 1024
# Keys with at most this many rows are never salted.
HOT_FLOOR = 4096
MAX_SALTS = 256


def broadcast_bounded(df: DataFrame, bound_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when its known row bound is within ``max_rows``.

    Without the hint the join falls back to a shuffle join, which adaptive execution
    may still turn into a broadcast once it has measured the side.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, salts: int = 64, rows: int | None = None) -> DataFrame:
    """Join ``big`` to a small table, broadcasting it when its row count is within ``max_rows``.

    Beyond that the small side is replicated over ``salts`` salts and the big side
    spread by a hash of its row, so even a key with few distinct values keeps
    ``salts`` tasks busy. ``rows``, when known, saves counting the small side.
    """
    if (small.count() if rows is None else rows) <= max_rows:
        return big.join(F.broadcast(small), on, how)
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted join does not support {how!r}")
    salt = "_join_salt"
    spread = big.withColumn(salt, F.pmod(F.xxhash64(*big.columns), F.lit(salts)).cast("int"))
    copies = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    keys = [on] if isinstance(on, str) else list(on)
    return spread.join(copies, keys + [salt], how).drop(salt)


def hot_keys(counts: DataFrame, keys: list[str], count_col: str, total: int, floor: int = HOT_FLOOR,
             share_inverse: int = HOT_SHARE_INVERSE, max_salts: int = MAX_SALTS) -> DataFrame:
    """Keys whose count exceeds max(floor, total / share_inverse), with a salt count each.

    ``total`` is the sum of ``count_col``. Fewer than ``share_inverse`` keys can pass,
    whatever the data size, so the list is collected and returned as a small local
    frame that every join can broadcast. Each hot key gets about one salt per
    threshold's worth of rows, capped at ``max_salts``.
    """
    threshold = max(float(floor), total / share_inverse)
    salts = F.least(F.ceil(F.col(count_col) / F.lit(threshold)), F.lit(max_salts)).cast("int")
    hot = counts.where(F.col(count_col) > F.lit(threshold)).select(*keys, salts.alias("_salts"))
    rows = hot.collect()
    return counts.sparkSession.createDataFrame(rows, hot.schema)


def salted_lookup_join(big: DataFrame, lookup: DataFrame, keys: list[str], hot: DataFrame,
                       spread: list[Column | str], how: str = "inner") -> DataFrame:
    """Join ``big`` to a one-row-per-key ``lookup`` with hot keys split over salts.

    ``hot`` comes from :func:`hot_keys` (keys, or some of them, and ``_salts``). Rows of ``big`` with a
    hot key are spread over its salts by a hash of ``spread``; the matching lookup row
    is copied once per salt. Cold keys use salt 0 and join as usual.
    """
    salt = "_salt"
    hot_b = F.broadcast(hot)
    named = [k for k in keys if k in hot.columns]
    big_s = (big.join(hot_b, named, "left")
             .withColumn(salt, F.when(F.col("_salts").isNull(), F.lit(0))
                         .otherwise(F.pmod(F.xxhash64(*spread), F.col("_salts")).cast("int")))
             .drop("_salts"))
    lookup_s = (lookup.join(hot_b, named, "left")
                .withColumn(salt, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                .drop("_salts"))
    return big_s.join(lookup_s, keys + [salt], how).drop(salt)
