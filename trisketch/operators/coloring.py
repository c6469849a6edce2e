"""Vertex colourings, edge buckets and colour-triple replication.

Colour and bucket parameters may be plain values or columns of the edge frame (for
example after joining a table of runs), so many runs evaluate in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash, as_column, seeded_uniform
from trisketch.operators.graph import GRAPH, graph_vertices


def color_vertices(canon: DataFrame, colors, a, b, by=GRAPH) -> DataFrame:
    """Colour h(vertex; a, b, colors) for every end of a canonical edge."""
    return graph_vertices(canon, by).withColumn("color", affine_hash(F.col("vertex"), a, b, colors))


def color_vertices_independent(canon: DataFrame, colors, seed, by=GRAPH) -> DataFrame:
    """An independent uniform colour per vertex, a fixed function of (seed, vertex)."""
    return graph_vertices(canon, by).withColumn("color", seeded_uniform(seed, [F.col("vertex")], colors))


def monochromatic_edges(canon: DataFrame, colors, a, b) -> DataFrame:
    """Edges whose ends share their affine colour, tagged with it."""
    cu = affine_hash(F.col("u"), a, b, colors)
    cv = affine_hash(F.col("v"), a, b, colors)
    return canon.where(cu == cv).withColumn("color", cu)


def monochromatic_edges_independent(canon: DataFrame, colors, seed) -> DataFrame:
    """Edges whose ends share their independent colour, tagged with it."""
    cu = seeded_uniform(seed, [F.col("u")], colors)
    cv = seeded_uniform(seed, [F.col("v")], colors)
    return canon.where(cu == cv).withColumn("color", cu)


def bucket_edges(canon: DataFrame, colors, seed) -> DataFrame:
    """Put each canonical edge in bucket 0..colors-1, a fixed function of (seed, u, v)."""
    return canon.withColumn("bucket", seeded_uniform(seed, [F.col("u"), F.col("v")], colors))


def replicate_by_color_triple(canon: DataFrame, colors, a, b) -> DataFrame:
    """Each edge once per i in 0..colors-1, keyed by the sorted triple (h(u), h(v), i)."""
    cu = affine_hash(F.col("u"), a, b, colors)
    cv = affine_hash(F.col("v"), a, b, colors)
    i = F.col("i")
    replicated = canon.withColumn("i", F.explode(F.sequence(F.lit(0), as_column(colors).cast("int") - 1)))
    return replicated.withColumn("triple", F.sort_array(F.array(cu, cv, i)))


def color_class_sizes(mono: DataFrame, by=GRAPH) -> DataFrame:
    """Monochromatic edges per group and colour."""
    return mono.groupBy(*by, "color").agg(F.count("*").alias("edges"))
