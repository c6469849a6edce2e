"""Triangles that a graph gains by new edges, counted without looking at the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph import GRAPH, edge_ends


def new_triangles(old: DataFrame, new: DataFrame, tag: str, by=GRAPH) -> DataFrame:
    """Triangles per group and ``tag`` of ``new`` that hold at least one new edge; each counts for the last tag among its edges.

    ``old`` and ``new`` are canonical edges without common rows. Edges are put in an order, old ones
    first and new ones by tag, and a triangle is found from its last edge: the neighbours of that
    edge's end with the lower degree are looked up at the other end. So the work depends on the new
    edges and their lower degrees, not on the triangles that were there.
    """
    by = list(by)
    place = lambda fresh: F.struct(F.lit(fresh).alias("fresh"), (F.col(tag) if fresh else F.lit("")).alias("tag"), "u", "v").alias("place")
    edges = old.select(*by, "u", "v", place(False)).union(new.select(*by, "u", "v", place(True)))
    ends = (edges.select(*by, F.col("u").alias("vertex"), F.col("v").alias("other"), "place")
            .union(edges.select(*by, "v", "u", "place")))
    touched = edge_ends(new, by).select(*by, "vertex").distinct()
    degree = ends.join(touched, [*by, "vertex"], "left_semi").groupBy(*by, "vertex").agg(F.count("*").alias("degree"))
    known = new.select(*by, "u", "v", F.col(tag).alias("tag"), place(True).alias("last"))
    for end in ("u", "v"):
        known = known.join(degree.select(*by, F.col("vertex").alias(end), F.col("degree").alias(f"{end}_degree")), [*by, end])
    low = F.col("u_degree") <= F.col("v_degree")
    pivots = known.select(*by, "tag", "last", F.when(low, F.col("u")).otherwise(F.col("v")).alias("vertex"), F.when(low, F.col("v")).otherwise(F.col("u")).alias("far"))
    paths = (pivots.join(ends, [*by, "vertex"]).where("place < last")
             .select(*by, "tag", "last", F.least("far", "other").alias("u"), F.greatest("far", "other").alias("v")))
    return (paths.join(edges, [*by, "u", "v"]).where("place < last").groupBy(*by, F.col("tag").alias(tag)).agg(F.count("*").alias("new_triangles")))
