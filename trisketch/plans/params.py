"""Default run parameters of the single-run queries, and access to hash rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Colours or buckets C, hash family f, hash row j, number of runs R and seed used by
# the single-run graph queries.
COLORS = 4
FAMILY = 1
HASH_ROW = 0
RUNS = 5
SEED = 42


def family_rows(hash_params: DataFrame, family: int, count: int) -> list[dict]:
    """Rows j = 0..count-1 of a hash family, collected (a family has at most 16 rows)."""
    rows = (hash_params.where((F.col("family_id") == family) & (F.col("j") >= 0) & (F.col("j") < count))
            .select("j", "a", "b", "ga", "gb").dropDuplicates(["j"]).orderBy("j").collect())
    if len(rows) != count:
        raise ValueError(f"hash family {family} has {len(rows)} of the rows 0..{count - 1}")
    return [r.asDict() for r in rows]


def with_runs(df: DataFrame, runs: list[dict], fields=("j", "a", "b")) -> DataFrame:
    """Repeat every row once per run, adding the run's fields as columns (``j`` becomes ``run``)."""
    structs = [F.struct(*[F.lit(r[f]).alias("run" if f == "j" else f) for f in fields]) for r in runs]
    return df.withColumn("_run", F.explode(F.array(*structs))).select("*", "_run.*").drop("_run")
