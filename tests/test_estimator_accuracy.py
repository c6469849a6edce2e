"""Allowed errors of the seeded estimators on the largest tables."""

import os

import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from trisketch.functions.hashing import seeded_uniform
from trisketch.operators import coloring, graph, triangles
from trisketch.tables import read_table

SEEDS = list(range(1, 21))
C = 4


@pytest.fixture(scope="module")
def canon(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    return graph.canonical_edges(read_table(spark, folder, "edges"))


@pytest.fixture(scope="module")
def exact(canon):
    return {r.graph_id: r.triangles for r in triangles.triangle_count(canon).collect()}


def _mean_estimates(counts):
    per_seed = counts.groupBy("graph_id", "seed").agg((F.sum("triangles") * C * C).alias("e"))
    return {r.graph_id: r.m for r in per_seed.groupBy("graph_id").agg((F.sum("e") / len(SEEDS)).alias("m")).collect()}


def test_independent_colour_estimates_are_close_on_average(canon, exact):
    seeded = canon.withColumn("seed", F.explode(F.array(*[F.lit(s) for s in SEEDS])))
    cu = seeded_uniform(F.col("seed"), [F.col("u")], C)
    cv = seeded_uniform(F.col("seed"), [F.col("v")], C)
    mono = seeded.where(cu == cv).withColumn("color", cu)
    means = _mean_estimates(triangles.triangle_count(mono, ["graph_id", "seed", "color"]))
    big = [g for g, t in exact.items() if t >= 10_000]
    assert big
    for g in big:
        assert abs(means.get(g, 0) - exact[g]) <= 0.1 * exact[g], (g, means.get(g), exact[g])


def test_partition_estimates_are_close_on_average(canon, exact):
    seeded = canon.withColumn("seed", F.explode(F.array(*[F.lit(s) for s in SEEDS])))
    bucketed = seeded.withColumn("bucket", seeded_uniform(F.col("seed"), [F.col("u"), F.col("v")], C))
    means = _mean_estimates(triangles.triangle_count(bucketed, ["graph_id", "seed", "bucket"]))
    big = [g for g, t in exact.items() if t >= 10_000]
    for g in big:
        assert abs(means.get(g, 0) - exact[g]) <= 0.1 * exact[g], (g, means.get(g), exact[g])


def test_bucket_and_colour_shares(canon):
    buckets = coloring.bucket_edges(canon, C, 42)
    sizes = buckets.groupBy("graph_id").agg(F.count("*").alias("n"))
    shares = (buckets.groupBy("graph_id", "bucket").count().join(sizes, "graph_id")
              .where(F.col("n") >= 10_000).select("graph_id", (F.col("count") / F.col("n")).alias("share")).collect())
    assert shares
    assert all(abs(r.share - 1 / C) <= 0.02 for r in shares)
    colors = coloring.color_vertices_independent(canon, C, 42)
    counts = colors.groupBy("graph_id").agg(F.count("*").alias("n"))
    cshares = (colors.groupBy("graph_id", "color").count().join(counts, "graph_id")
               .where(F.col("n") >= 10_000).select((F.col("count") / F.col("n")).alias("share")).collect())
    assert all(abs(r.share - 1 / C) <= 0.02 for r in cshares)
