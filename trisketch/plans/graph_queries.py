"""Graph queries over a folder of tables: cleaning, colourings and triangle counts.

Each function takes a session and the folder holding the tables and returns a
DataFrame. Single-run queries use the defaults of :mod:`trisketch.plans.params`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.partitioning import at_least_cores
from trisketch.operators import coloring, graph, triangles
from trisketch.plans.params import COLORS, FAMILY, HASH_ROW, RUNS, SEED, family_rows, with_runs
from trisketch.sources.edge_text import invalid_edge_lines, read_edges
from trisketch.tables import read_table


def _edges(spark, folder):
    return read_table(spark, folder, "edges")


def _graph_ids_in_edges(edges: DataFrame) -> DataFrame:
    return edges.select("graph_id").distinct()


def _fill_graphs(edges: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """One row per graph present in ``edges``; graphs without a value get 0."""
    return (_graph_ids_in_edges(edges).join(values, "graph_id", "left")
            .select("graph_id", F.coalesce(F.col(column), F.lit(0).cast("long")).alias(column)))


def canonical_edge_set(spark: SparkSession, folder: str) -> DataFrame:
    """Simple undirected edge set of every graph (u < v), without loops, null ends or repeats."""
    return graph.canonical_edges(_edges(spark, folder))


def edge_rows_per_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows as loaded per registered graph, repeats and loops counted; 0 for graphs without rows."""
    counts = graph.edge_rows(_edges(spark, folder))
    graphs = read_table(spark, folder, "graphs").select("graph_id")
    return graphs.join(counts, "graph_id", "left").select(
        "graph_id", F.coalesce("edges", F.lit(0).cast("long")).alias("edges"))


def largest_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Largest end id of every graph with complete rows (the size a colour lookup table would need)."""
    return graph.max_vertex_id(_edges(spark, folder))


def vertex_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted neighbour array and degree of every vertex of every simple graph."""
    return graph.adjacency(graph.canonical_edges(_edges(spark, folder)))


def graph_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-row and simple-graph profile of every registered graph, to check uploads before counting."""
    return graph.graph_summary(_edges(spark, folder), read_table(spark, folder, "graphs"))


def _default_row(spark, folder) -> dict:
    return family_rows(read_table(spark, folder, "hash_params"), FAMILY, HASH_ROW + 1)[HASH_ROW]


def affine_vertex_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Shared affine colour of every vertex with the default hash row and colour count."""
    row = _default_row(spark, folder)
    canon = graph.canonical_edges(_edges(spark, folder))
    return coloring.color_vertices(canon, COLORS, row["a"], row["b"])


def independent_vertex_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Independent seeded colour of every vertex with the default seed and colour count."""
    canon = graph.canonical_edges(_edges(spark, folder))
    return coloring.color_vertices_independent(canon, COLORS, SEED)


def same_color_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical edges whose ends share their affine colour, the first round's sample."""
    row = _default_row(spark, folder)
    canon = graph.canonical_edges(_edges(spark, folder))
    return coloring.monochromatic_edges(canon, COLORS, row["a"], row["b"])


def random_edge_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random bucket of every canonical edge."""
    return coloring.bucket_edges(graph.canonical_edges(_edges(spark, folder)), COLORS, SEED)


def color_triple_replicas(spark: SparkSession, folder: str) -> DataFrame:
    """Each canonical edge once per colour, keyed by the sorted colour triple it may close."""
    row = _default_row(spark, folder)
    canon = graph.canonical_edges(_edges(spark, folder))
    return coloring.replicate_by_color_triple(canon, COLORS, row["a"], row["b"]).select(
        "graph_id", "u", "v", "i", "triple")


def _run_rows(spark, folder) -> list[dict]:
    return family_rows(read_table(spark, folder, "hash_params"), FAMILY, RUNS)


def color_class_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Monochromatic edges per graph, run and colour: the load of each first-round group."""
    canon = graph.canonical_edges(_edges(spark, folder))
    per_run = with_runs(canon, _run_rows(spark, folder))
    mono = coloring.monochromatic_edges(per_run, COLORS, F.col("a"), F.col("b"))
    return (coloring.color_class_sizes(mono, ["graph_id", "run"])
            .select("graph_id", F.col("run").cast("int"), "color", "edges"))


def triangles_per_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Exact triangle count of every graph present in edges (0 when it has none)."""
    edges = _edges(spark, folder)
    counts = triangles.triangle_count(graph.canonical_edges(edges))
    return _fill_graphs(edges, counts, "triangles")


def triangles_per_color_triple(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of every graph split by the sorted colours of their vertices."""
    row = _default_row(spark, folder)
    canon = graph.canonical_edges(_edges(spark, folder))
    return triangles.triangles_by_color_triple(canon, COLORS, row["a"], row["b"])


def two_round_exact_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact triangle totals from the two-round count over colour-triple groups."""
    row = _default_row(spark, folder)
    edges = _edges(spark, folder)
    ranked, hot = triangles.ranked_edges(graph.canonical_edges(edges))
    replicated = coloring.replicate_by_color_triple(ranked, COLORS, row["a"], row["b"])
    per_group = triangles.triangles_in_triple_groups(replicated, COLORS, row["a"], row["b"], hot=hot)
    totals = per_group.groupBy("graph_id").agg(F.sum("triangles").cast("long").alias("triangles"))
    return _fill_graphs(edges, totals, "triangles")


def color_sampling_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """C squared times the monochromatic triangles, per graph and affine-colour run (0 for empty runs)."""
    edges = _edges(spark, folder)
    runs = _run_rows(spark, folder)
    per_run = with_runs(graph.canonical_edges(edges), runs)
    mono = coloring.monochromatic_edges(per_run, COLORS, F.col("a"), F.col("b"))
    counts = triangles.triangle_count(mono, ["graph_id", "run", "color"])
    c2 = COLORS * COLORS
    est = counts.groupBy("graph_id", "run").agg((F.sum("triangles") * F.lit(c2)).cast("long").alias("estimate"))
    base = with_runs(_graph_ids_in_edges(edges), runs, fields=("j",))
    return (base.join(est, ["graph_id", "run"], "left")
            .select("graph_id", F.col("run").cast("int").alias("run"),
                    F.coalesce("estimate", F.lit(0).cast("long")).alias("estimate")))


def independent_color_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """C squared times the triangles whose vertices share an independent seeded colour."""
    edges = _edges(spark, folder)
    mono = coloring.monochromatic_edges_independent(graph.canonical_edges(edges), COLORS, SEED)
    counts = triangles.triangle_count(mono, ["graph_id", "color"])
    est = counts.groupBy("graph_id").agg((F.sum("triangles") * F.lit(COLORS * COLORS)).cast("long").alias("estimate"))
    return _fill_graphs(edges, est, "estimate")


def partition_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """C squared times the triangles whose three edges share a seeded random bucket."""
    edges = _edges(spark, folder)
    bucketed = coloring.bucket_edges(graph.canonical_edges(edges), COLORS, SEED)
    counts = triangles.triangle_count(bucketed, ["graph_id", "bucket"])
    est = counts.groupBy("graph_id").agg((F.sum("triangles") * F.lit(COLORS * COLORS)).cast("long").alias("estimate"))
    return _fill_graphs(edges, est, "estimate")


def typed_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (u, v) of every valid uploaded edge line; a line stored twice gives two rows."""
    return read_edges(at_least_cores(read_table(spark, folder, "edge_lines")))


def quarantined_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid uploaded edge lines, once per file and line number, with the reason."""
    return invalid_edge_lines(at_least_cores(read_table(spark, folder, "edge_lines")))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per degree of every graph's simple graph."""
    return graph.degree_distribution(graph.canonical_edges(_edges(spark, folder)))


def transitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Global clustering coefficient: 3 * triangles / wedges per graph present in edges (NULL without wedges)."""
    edges = _edges(spark, folder)
    canon = graph.canonical_edges(edges)
    tri = _fill_graphs(edges, triangles.triangle_count(canon), "triangles")
    wedges = graph.wedge_counts(canon)
    out = tri.join(wedges, "graph_id", "left")
    w = F.coalesce(F.col("wedges"), F.lit(0).cast("decimal(38,0)"))
    return out.select("graph_id", "triangles", w.alias("wedges"),
                      F.when(w > 0, F.lit(3.0) * F.col("triangles") / w.cast("double")).alias("transitivity"))
