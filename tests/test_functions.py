"""Join strategies and aggregate helpers on their large-input paths."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash, seeded_uniform, sign_hash
from trisketch.functions.joins import hot_keys, join_small, salted_lookup_join
from trisketch.functions.stats import exclusive_running_sum, small_group_median


def test_salted_fallback_equals_broadcast(spark):
    big = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id").alias("x"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "k LONG, tag STRING")
    wide = sorted(join_small(big, small, "k").collect())
    salted = sorted(join_small(big, small, "k", max_rows=0, salts=7).collect())
    assert wide == salted and len(wide) == 2000 // 3 + 1 + 2 * (2000 // 3 + 1)
    left = sorted(join_small(big, small, "k", how="left", max_rows=0, salts=5).collect())
    assert len(left) == len(wide) + big.where("k = 2").count()


def test_salted_lookup_join_splits_hot_keys(spark):
    big = spark.range(5000).select(F.when(F.col("id") < 4000, 0).otherwise(F.col("id")).alias("k"),
                                   F.col("id").alias("x"))
    lookup = big.select("k").distinct().withColumn("v", F.col("k") * 2)
    counts = big.groupBy("k").agg(F.count("*").alias("n"))
    hot = hot_keys(counts, ["k"], "n", total=5000, floor=100)
    assert [r.k for r in hot.collect()] == [0]
    joined = salted_lookup_join(big, lookup, ["k"], hot, spread=["x"])
    assert joined.count() == 5000
    assert joined.where("v <> k * 2").count() == 0


def test_running_sum_across_blocks(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(s, t0 + dt.timedelta(seconds=7 * i), i % 5 + 1) for s in (1, 2) for i in range(60)]
    df = spark.createDataFrame(rows, "setting_id LONG, batch_time TIMESTAMP, lines LONG")
    got = exclusive_running_sum(df, ["setting_id"], "batch_time", "lines", "before", block_seconds=60)
    w = Window.partitionBy("setting_id").orderBy("batch_time").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("lines").over(w), F.lit(0)).cast("long"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_median_of_small_groups(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 10.0), (2, 5.0), (2, -1.0), (2, 3.0)], "g INT, x DOUBLE")
    got = {r.g: r.m for r in df.groupBy("g").agg(small_group_median(F.col("x")).alias("m")).collect()}
    assert got == {1: 3.0, 2: 3.0}


def test_hash_expressions(spark):
    df = spark.createDataFrame([(-7,), (0,), (8191,), (9 * 10 ** 18,), (-(2 ** 63),)], "x LONG")
    rows = df.select("x", affine_hash(F.col("x"), 1237, 4519, 64).alias("h"),
                     sign_hash(F.col("x"), 2711, 101).alias("s"), seeded_uniform(42, [F.col("x")], 4).alias("c")).collect()
    for r in rows:
        assert r.h == ((1237 * r.x + 4519) % 8191) % 64
        assert r.s == (1 if ((2711 * r.x + 101) % 8191) % 2 == 0 else -1)
        assert 0 <= r.c < 4
