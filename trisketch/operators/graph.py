"""Edge-list cleaning and per-graph profiles.

Edge rows arrive dirty: repeated rows, both directions of an edge, self-loops and
null ends. Every triangle operator works on :func:`canonical_edges`, the simple
undirected edge set of each graph, with ``u < v``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAPH = ("graph_id",)


def _complete(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u").isNotNull() & F.col("v").isNotNull())


def canonical_edges(edges: DataFrame, by=GRAPH) -> DataFrame:
    """Distinct unordered pairs of distinct vertices per group, as ``u < v``."""
    by = list(by)
    return (_complete(edges).where(F.col("u") != F.col("v"))
            .select(*by, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .distinct())


def edge_ends(canon: DataFrame, by=GRAPH) -> DataFrame:
    """Both ends of every canonical edge, one row per (edge, end)."""
    by = list(by)
    return (canon.select(*by, F.col("u").alias("vertex"), F.col("v").alias("other"))
            .unionByName(canon.select(*by, F.col("v").alias("vertex"), F.col("u").alias("other"))))


def graph_vertices(canon: DataFrame, by=GRAPH) -> DataFrame:
    """Distinct ends of canonical edges."""
    by = list(by)
    return (canon.select(*by, F.col("u").alias("vertex"))
            .unionByName(canon.select(*by, F.col("v").alias("vertex"))).distinct())


def adjacency(canon: DataFrame, by=GRAPH) -> DataFrame:
    """Sorted symmetric neighbour array and degree of every vertex.

    The array of a vertex is built by partial aggregation, but it is one row, so a
    hub's neighbour list must fit in a task. Triangle counting never builds it; it
    uses the degree-oriented lists of :mod:`trisketch.operators.triangles`, whose
    length is bounded by the square root of twice the edge count.
    """
    by = list(by)
    return (edge_ends(canon, by).groupBy(*by, "vertex")
            .agg(F.sort_array(F.collect_list("other")).alias("neighbors"))
            .withColumn("degree", F.size("neighbors").cast("int")))


def edge_rows(edges: DataFrame) -> DataFrame:
    """Rows per graph with both ends set; repeats, both directions and loops count."""
    return _complete(edges).groupBy("graph_id").agg(F.count("*").alias("edges"))


def max_vertex_id(edges: DataFrame) -> DataFrame:
    """Largest end id per graph over rows with both ends set (a maximum, not a vertex count)."""
    return _complete(edges).groupBy("graph_id").agg(F.max(F.greatest("u", "v")).alias("max_id"))


def graph_summary(edges: DataFrame, graph_ids: DataFrame) -> DataFrame:
    """Raw-row profile and simple-graph size for every graph in ``graph_ids``."""
    complete = F.col("u").isNotNull() & F.col("v").isNotNull()
    raw = edges.groupBy("graph_id").agg(
        F.count("*").alias("rows"),
        F.count_if(~complete).alias("null_rows"),
        F.count_if(complete & (F.col("u") == F.col("v"))).alias("self_loops"),
        F.count_if(complete & (F.col("u") != F.col("v"))).alias("proper_rows"),
        F.max(F.when(complete, F.greatest("u", "v"))).alias("max_id"))
    canon = canonical_edges(edges)
    simple = canon.groupBy("graph_id").agg(F.count("*").alias("canonical"))
    vertices = graph_vertices(canon).groupBy("graph_id").agg(F.count("*").alias("vertices"))
    zero = F.lit(0).cast("long")
    out = (graph_ids.select("graph_id").distinct()
           .join(raw, "graph_id", "left").join(simple, "graph_id", "left").join(vertices, "graph_id", "left"))
    return out.select(
        "graph_id",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("null_rows", zero).alias("null_rows"),
        F.coalesce("self_loops", zero).alias("self_loops"),
        (F.coalesce("proper_rows", zero) - F.coalesce("canonical", zero)).alias("repeated_rows"),
        F.coalesce("canonical", zero).alias("canonical"),
        F.coalesce("vertices", zero).alias("vertices"),
        "max_id")


def degree_distribution(canon: DataFrame, by=GRAPH) -> DataFrame:
    """How many vertices have each degree, per group; shows the skew a count will meet."""
    by = list(by)
    degree = edge_ends(canon, by).groupBy(*by, "vertex").agg(F.count("*").alias("degree"))
    return degree.groupBy(*by, "degree").agg(F.count("*").alias("vertices"))


def wedge_counts(canon: DataFrame, by=GRAPH) -> DataFrame:
    """Paths of length two per group: the sum over vertices of degree * (degree - 1) / 2, exact."""
    by = list(by)
    degree = edge_ends(canon, by).groupBy(*by, "vertex").agg(F.count("*").cast("decimal(38,0)").alias("d"))
    return degree.groupBy(*by).agg(F.sum(F.col("d") * (F.col("d") - 1) / 2).cast("decimal(38,0)").alias("wedges"))
