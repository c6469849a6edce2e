"""Exact triangle counting and the sampling estimators built on it.

Counting orients every canonical edge from its lower to its higher end in
(degree, id) order and intersects the forward neighbour lists of both ends; each
triangle is then found exactly once, at its lowest vertex. A forward list never
exceeds sqrt(2m) entries for m edges, so no row grows with a hub's degree. The only
keys that still concentrate rows are hub vertices on the receiving end of edges;
those joins go through :func:`salted_lookup_join`, which spreads hub rows over
salts. Everything takes grouping columns ``by`` (graph, run, colour, bucket ...), so
many independent counts share one plan and one set of shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import affine_hash
from trisketch.functions.joins import HOT_FLOOR, hot_keys, salted_lookup_join
from trisketch.functions.ranking import ranked_rows
from trisketch.operators.graph import GRAPH, edge_ends
from trisketch.session import materialize


def ranked_edges(canon: DataFrame, by=GRAPH, hot_floor: int = HOT_FLOOR) -> tuple[DataFrame, DataFrame]:
    """Canonical edges (u, v) with ``forward`` and ``top_degree``, and the hot-vertex list.

    ``forward`` tells whether u comes before v in (degree, id) order, ``top_degree`` is the degree of
    the later end. Edges to a vertex without other neighbours close no triangle and are left out.
    Runs, classes and colour groups that take some of a graph's edges can keep the order of the whole
    graph, so one ranking serves all of them.

    The canonical edges, the degrees and the result are written once to the session's
    checkpoint folder: the later steps read each of them several times, and reading
    stored rows is cheaper and safer than recomputing their lineage (a lost
    executor then costs one stage, not the whole history).
    """
    by = list(by)
    stored = materialize(canon.select(*by, "u", "v"), "canonical_edges")
    degree = materialize(edge_ends(stored, by).groupBy(*by, "vertex").agg(F.count("*").alias("degree")), "degrees")
    hot = hot_keys(degree, by + ["vertex"], "degree", total=2 * stored.count(), floor=hot_floor)
    degree = degree.where("degree > 1")
    du = degree.select(*by, F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = degree.select(*by, F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    with_du = salted_lookup_join(stored, du, by + ["u"], hot.withColumnRenamed("vertex", "u"), spread=["v"])
    both = salted_lookup_join(with_du, dv, by + ["v"], hot.withColumnRenamed("vertex", "v"), spread=["u"])
    forward = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    ranked = both.select(*by, "u", "v", forward.alias("forward"), F.greatest("du", "dv").alias("top_degree"))
    return materialize(ranked, "ranked_edges"), hot


def numbered_edges(canon: DataFrame, by=GRAPH, hot_floor: int = HOT_FLOOR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """:func:`ranked_edges` of all groups between vertex numbers, the hot numbers, and the stored vertices.

    Vertices are numbered from 1 in the order of group and id, so numbers compare as ids do and name the
    group too: later steps sort, hash and send one INT instead of group and id.
    """
    by = list(by)
    degree = materialize(edge_ends(canon, by).groupBy(*by, "vertex").agg(F.count("*").alias("degree")), "degrees")
    vertices = materialize(ranked_rows(degree, [], [F.asc(c) for c in [*by, "vertex"]]).withColumnRenamed("rank", "number"), "vertices")
    total = vertices.agg(F.sum("degree")).first()[0] or 0
    hot = hot_keys(vertices, [*by, "vertex", "number"], "degree", total=total, floor=hot_floor)
    edges, named = canon.select(*by, "u", "v"), hot.drop("number")
    for x, y in ("uv", "vu"):
        found = vertices.where("degree > 1").select(*by, F.col("vertex").alias(x), F.col("number").alias(f"n{x}"), F.col("degree").alias(f"d{x}"))
        edges = salted_lookup_join(edges, found, [*by, x], named.withColumnRenamed("vertex", x), spread=[y])
    forward = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("nu") < F.col("nv")))
    ranked = edges.select(F.col("nu").alias("u"), F.col("nv").alias("v"), forward.alias("forward"), F.greatest("du", "dv").alias("top_degree"))
    return materialize(ranked, "ranked_edges"), hot.select(F.col("number").alias("vertex"), "_salts"), vertices


def closing_vertices(canon: DataFrame, by=GRAPH, hot_floor: int = HOT_FLOOR, hot: DataFrame | None = None) -> DataFrame:
    """For each oriented edge (src, dst), the array of vertices w closing a triangle src-dst-w.

    Every triangle appears in exactly one row (that of its two lowest vertices). Forward lists
    are in the order of the orientation, so w comes after dst in the list of src: only that rest
    of the list travels with an edge, and the last edge of each list does not travel at all.
    With ``hot``, ``canon`` are edges of :func:`ranked_edges`, or some of them in each group.
    """
    by = list(by)
    if hot is None:
        canon, hot = ranked_edges(canon, by, hot_floor)
    src, dst = (F.when(F.col("forward"), F.col(a)).otherwise(F.col(b)) for a, b in ("uv", "vu"))
    oriented = canon.select(*by, src.alias("src"), dst.alias("dst"), "top_degree")
    # Stating every key as non-null lets both uses of the forward lists share one shuffle.
    known = F.col("src").isNotNull() & F.col("dst").isNotNull()
    for c in by:
        known = known & F.col(c).isNotNull()
    ordered = F.sort_array(F.collect_list(F.struct("top_degree", "dst")))
    forward = oriented.where(known).groupBy(*by, "src").agg(ordered.alias("listed")).select(*by, "src", F.col("listed.dst").alias("out"))
    pairs = (forward.select(*by, "src", "out", F.posexplode("out").alias("pos", "dst")).where(F.col("pos") + 1 < F.size("out"))
             .select(*by, "src", "dst", F.slice("out", F.col("pos") + 2, F.size("out")).alias("rest")))
    out_dst = forward.select(*by, F.col("src").alias("dst"), F.col("out").alias("out_dst"))
    joined = salted_lookup_join(pairs, out_dst, by + ["dst"], hot.withColumnRenamed("vertex", "dst"),
                                spread=["src"])
    return joined.select(*by, "src", "dst", F.array_intersect("rest", "out_dst").alias("common"))


def hot_in_groups(hot: DataFrame) -> DataFrame:
    """The hot vertices of :func:`ranked_edges` whatever their graph, for groups that do not name it."""
    return hot.groupBy("vertex").agg(F.max("_salts").alias("_salts"))


def triangle_count(canon: DataFrame, by=GRAPH, hot_floor: int = HOT_FLOOR, hot: DataFrame | None = None) -> DataFrame:
    """Triangles per group; a group without any two-edge path may have no row (read it as 0)."""
    by = list(by)
    closing = closing_vertices(canon, by, hot_floor, hot)
    return closing.groupBy(*by).agg(F.sum(F.size("common")).cast("long").alias("triangles"))


def triangles_by_color_triple(canon: DataFrame, colors, a, b, by=GRAPH, hot_floor: int = HOT_FLOOR) -> DataFrame:
    """Triangles per group and sorted triple of vertex colours h(x; a, b, colors)."""
    by = list(by)
    closing = closing_vertices(canon, by, hot_floor)
    cu = affine_hash(F.col("src"), a, b, colors)
    cv = affine_hash(F.col("dst"), a, b, colors)
    listed = closing.select(*by, cu.alias("cu"), cv.alias("cv"), F.explode("common").alias("w"))
    triple = F.sort_array(F.array(F.col("cu"), F.col("cv"), affine_hash(F.col("w"), a, b, colors)))
    return listed.groupBy(*by, triple.alias("triple")).agg(F.count("*").alias("triangles"))


def triangles_in_triple_groups(replicated: DataFrame, colors, a, b, by=GRAPH,
                               hot_floor: int = HOT_FLOOR, hot: DataFrame | None = None) -> DataFrame:
    """Second round of the two-round exact count.

    ``replicated`` holds each canonical edge once per colour triple that could
    contain it (see ``replicate_by_color_triple``). Within each triple group only the
    triangles whose own sorted colours equal the group key are counted, so every
    triangle is counted in exactly one group. With ``hot``, the edges were ranked by
    :func:`ranked_edges` before they were replicated.
    """
    by = list(by)
    groups = by + ["triple"]
    # For one edge, different i give different sorted triples ({h(u), h(v), i} changes with i),
    # so replicated canonical edges are already unique per group and need no distinct.
    edges = replicated.select(*groups, "u", "v", *(["forward", "top_degree"] if hot is not None else []))
    closing = closing_vertices(edges, groups, hot_floor, hot)
    cu = affine_hash(F.col("src"), a, b, colors)
    cv = affine_hash(F.col("dst"), a, b, colors)

    def own_triple(w: Column) -> Column:
        return F.sort_array(F.array(cu, cv, affine_hash(w, a, b, colors))) == F.col("triple")

    matched = F.size(F.filter(F.col("common"), own_triple))
    return closing.groupBy(*groups).agg(F.sum(matched).cast("long").alias("triangles"))


def scaled_estimate(counts: DataFrame, keys: list[str], colors_col: str = "colors") -> DataFrame:
    """Sum per-class triangle counts over ``keys`` and scale by colors squared."""
    c = F.col(colors_col).cast("long")
    return counts.groupBy(*keys).agg((F.sum("triangles") * F.first(c) * F.first(c)).cast("long").alias("estimate"))
