"""Hand-checkable graphs, brute force and estimator properties."""

import itertools
import random

import pytest
from plans import optimized_plan
from pyspark.sql import functions as F

from trisketch.operators import coloring, graph, triangles
from trisketch.plans.graph_queries import two_round_exact_triangles
from trisketch.plans.triangle_runs import run_estimates, sampled_class_edges

SCHEMA = "graph_id BIGINT, u BIGINT, v BIGINT"


def brute_force(rows):
    """Triangles per graph by enumerating vertex triples of the simple graph."""
    edges = {}
    for g, u, v in rows:
        if u is None or v is None or u == v:
            continue
        edges.setdefault(g, set()).add((min(u, v), max(u, v)))
    out = {}
    for g, es in edges.items():
        nbr = {}
        for u, v in es:
            nbr.setdefault(u, set()).add(v)
            nbr.setdefault(v, set()).add(u)
        out[g] = sum(1 for u, v in es for w in nbr[u] & nbr[v] if w > v)
    return out


def hand_graphs():
    rows = [(1, a, b) for a, b in itertools.combinations(range(1, 6), 2)]          # K5: 10 triangles
    rows += [(2, 1, 2), (2, 2, 3), (2, 3, 4), (2, 4, 1)]                             # square: 0
    rows += [(3, 1, 2), (3, 2, 3), (3, 3, 4), (3, 4, 1), (3, 1, 3)]                  # diamond: 2
    rows += [(4, 1, 2), (4, 2, 1), (4, 1, 2), (4, 2, 3), (4, 3, 1), (4, 3, 3), (4, None, 5)]  # dirty: 1
    rows += [(5, a, b) for a, b in itertools.combinations([-7, 0, 9 * 10 ** 18], 2)]  # extreme ids: 1
    rows += [(6, 0, i) for i in range(1, 9)] + [(6, i, i % 8 + 1) for i in range(1, 9)]  # wheel n=8: 8
    rows += [(7, 3, 3), (7, None, None)]                                             # only loops and nulls: 0
    return rows


def counts(df):
    return {r.graph_id: r.triangles for r in df.collect()}


@pytest.mark.parametrize("hot_floor", [0, 4096])
def test_hand_graphs(spark, hot_floor):
    rows = hand_graphs()
    edges = spark.createDataFrame(rows, SCHEMA)
    found = counts(triangles.triangle_count(graph.canonical_edges(edges), hot_floor=hot_floor))
    got = {g: found.get(g, 0) for g in range(1, 7)}
    assert got == {1: 10, 2: 0, 3: 2, 4: 1, 5: 1, 6: 8}
    assert got == brute_force(rows)


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(10, 16):
        n = rng.randint(5, 40)
        rows += [(g, rng.randint(-n, n), rng.randint(-n, n)) for _ in range(rng.randint(0, 6 * n))]
    edges = spark.createDataFrame(rows, SCHEMA)
    got = counts(triangles.triangle_count(graph.canonical_edges(edges), hot_floor=0))
    assert {g: got.get(g, 0) for g in brute_force(rows)} == brute_force(rows)


def test_canonical_edges_and_summary(spark):
    edges = spark.createDataFrame(hand_graphs(), SCHEMA)
    canon = {(r.graph_id, r.u, r.v) for r in graph.canonical_edges(edges).collect()}
    assert (4, 1, 2) in canon and (4, 2, 1) not in canon and all(u < v for _, u, v in canon)
    graph_ids = spark.createDataFrame([(g,) for g in range(1, 9)], "graph_id BIGINT")
    summary = {r.graph_id: r for r in graph.graph_summary(edges, graph_ids).collect()}
    dirty = summary[4]
    assert (dirty.rows, dirty.null_rows, dirty.self_loops, dirty.repeated_rows, dirty.canonical) == (7, 1, 1, 2, 3)
    assert summary[8].rows == 0 and summary[8].max_id is None
    assert summary[5].max_id == 9 * 10 ** 18


def test_two_round_count_is_exact_for_any_colours(spark):
    rows = [(1, a, b) for a, b in itertools.combinations(range(1, 9), 2) if (a * b) % 3]
    rows += [(2, a, b) for a, b in itertools.combinations([5, 8196, 16387, 3], 2)]
    edges = graph.canonical_edges(spark.createDataFrame(rows, SCHEMA))
    expected = brute_force(rows)
    for colors, a, b in [(1, 3, 5), (2, 1237, 4519), (3, 3571, 911), (5, 7019, 6151)]:
        replicated = coloring.replicate_by_color_triple(edges, colors, a, b)
        assert replicated.count() == colors * edges.count()
        per_group = triangles.triangles_in_triple_groups(replicated, colors, a, b, hot_floor=0)
        total = {r.graph_id: r.t for r in per_group.groupBy("graph_id").agg(F.sum("triangles").alias("t")).collect()}
        assert {g: total.get(g, 0) for g in expected} == expected
        by_triple = triangles.triangles_by_color_triple(edges, colors, a, b, hot_floor=0)
        summed = {r.graph_id: r.t for r in by_triple.groupBy("graph_id").agg(F.sum("triangles").alias("t")).collect()}
        assert {g: summed.get(g, 0) for g in expected} == expected


def test_one_colour_makes_estimators_exact(spark):
    rows = hand_graphs()
    edges = graph.canonical_edges(spark.createDataFrame(rows, SCHEMA))
    mono = coloring.monochromatic_edges(edges, 1, 1237, 4519)
    assert mono.count() == edges.count()
    indep = coloring.monochromatic_edges_independent(edges, 1, 42)
    buckets = coloring.bucket_edges(edges, 1, 42)
    for tagged, key in ((mono, "color"), (indep, "color"), (buckets, "bucket")):
        found = counts(triangles.triangle_count(tagged, ["graph_id", key], hot_floor=0)
                       .groupBy("graph_id").agg(F.sum("triangles").alias("triangles")))
        truth = brute_force(rows)
        assert {g: found.get(g, 0) for g in truth} == truth


def test_hash_collision_ids_share_a_colour(spark):
    rows = [(1, a, b) for a, b in itertools.combinations([5, 8196, 16387], 2)]
    edges = graph.canonical_edges(spark.createDataFrame(rows, SCHEMA))
    for a, b in [(1237, 4519), (3571, 911), (1, 0)]:
        colors = {r.color for r in coloring.color_vertices(edges, 4, a, b).collect()}
        assert len(colors) == 1


def test_colours_and_buckets_are_repeatable_and_order_free(spark):
    rows = [(1, i, (i * 7) % 50) for i in range(50)]
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame([(g, v, u) for g, u, v in reversed(rows)] + rows, SCHEMA).repartition(5)
    ca = graph.canonical_edges(a)
    cb = graph.canonical_edges(b)
    key = ["graph_id", "u", "v"]
    assert sorted(coloring.bucket_edges(ca, 4, 9).collect()) == sorted(coloring.bucket_edges(cb, 4, 9).collect())
    va = sorted(coloring.color_vertices_independent(ca, 4, 9).collect())
    vb = sorted(coloring.color_vertices_independent(cb, 4, 9).collect())
    assert va == vb
    assert coloring.bucket_edges(ca, 4, 9).select(*key).count() == ca.count()


def test_adjacency_degrees_sum_to_twice_the_edges(spark):
    edges = graph.canonical_edges(spark.createDataFrame(hand_graphs(), SCHEMA))
    adj = graph.adjacency(edges)
    per_graph = {r.graph_id: r.d for r in adj.groupBy("graph_id").agg(F.sum("degree").alias("d")).collect()}
    sizes = {r.graph_id: r.n for r in edges.groupBy("graph_id").agg(F.count("*").alias("n")).collect()}
    assert per_graph == {g: 2 * n for g, n in sizes.items()}
    row = [r for r in adj.collect() if r.graph_id == 1 and r.vertex == 3][0]
    assert list(row.neighbors) == [1, 2, 4, 5] and row.degree == 4


def test_exact_settings_of_a_graph_share_one_count(spark):
    canon = spark.createDataFrame([(g, u, v) for g in (1, 2) for u, v in itertools.combinations(range(3 + g), 2)], "graph_id long, u long, v long")
    settings = spark.createDataFrame(
        [(10, 1, "exact"), (11, 1, "exact"), (12, 1, "partition"), (13, 2, "exact"), (14, 2, "color"), (15, 3, "exact"), (16, 3, "exact")],
        "setting_id long, graph_id long, method string").withColumns(
            {"colors": F.lit(1), "repetitions": F.lit(1), "family_id": F.lit(1), "salt": F.lit(5).cast("long")})
    hash_row = spark.createDataFrame([(1, 0, 3, 7, 1, 1)], "family_id int, j int, a int, b int, ga int, gb int")
    found = {r.setting_id: r.estimate for r in run_estimates(canon, settings, hash_row).collect()}
    assert found == {10: 4, 11: 4, 12: 4, 13: 10, 14: 10, 15: 0, 16: 0}
    edges, _ = sampled_class_edges(canon, settings, hash_row)
    assert {r.setting_id: r["count"] for r in edges.groupBy("setting_id").count().collect()} == {10: 6, 12: 6, 13: 10, 14: 10}


HASH_ROWS = "family_id int, j int, a int, b int, ga int, gb int"


@pytest.fixture()
def stored_rows(monkeypatch):
    """Rows of every table that triangle counting stores."""
    sizes, store = [], triangles.materialize

    def counted(df, label):
        stored = store(df, label)
        sizes.append(stored.count())
        return stored
    monkeypatch.setattr(triangles, "materialize", counted)
    return sizes


def test_runs_of_a_graph_share_its_ranked_edges(spark, stored_rows):
    canon = spark.createDataFrame([(1, u, v) for u, v in itertools.combinations(range(12), 2)], SCHEMA)
    settings = spark.createDataFrame([(1, 1, "color", 1, 9, 1, 5), (2, 1, "independent", 1, 9, 1, 5)], (
        "setting_id long, graph_id long, method string, colors int, repetitions int, family_id int, salt long"))
    hash_rows = spark.createDataFrame([(1, j, 3 + j, 7, 1, 1) for j in range(9)], HASH_ROWS)
    assert {r.estimate for r in run_estimates(canon, settings, hash_rows).collect()} == {220}
    assert max(stored_rows) == 66


def test_colour_triples_share_the_ranked_edges_of_a_graph(spark, stored_rows, scratch_dir):
    spark.createDataFrame([(1, u, v) for u, v in itertools.combinations(range(12), 2)], SCHEMA).write.parquet(f"{scratch_dir}/edges.parquet")
    spark.createDataFrame([(1, 0, 1237, 4519, 1, 1)], HASH_ROWS).write.parquet(f"{scratch_dir}/hash_params.parquet")
    assert counts(two_round_exact_triangles(spark, scratch_dir)) == {1: 220}
    assert max(stored_rows) == 66


def test_seeded_classes_are_drawn_once(spark):
    canon = spark.createDataFrame([(1, 1, 2)], SCHEMA).repartition(2)
    settings = spark.createDataFrame([(1, 1, "independent", 2, 1, 1, 5), (2, 1, "partition", 2, 1, 1, 5)], (
        "setting_id long, graph_id long, method string, colors int, repetitions int, family_id int, salt long"))
    edges, _ = sampled_class_edges(canon, settings, spark.createDataFrame([(1, 0, 3, 7, 1, 1)], HASH_ROWS))
    # One for each end of an independently coloured edge, and one for an edge's bucket.
    assert optimized_plan(edges.where("cls is not null")).count("md5(") == 3


def test_runs_of_an_exactly_counted_graph_share_its_triangles(spark, monkeypatch):
    searched, closing = [], triangles.closing_vertices

    def counted(canon, *args, **kwargs):
        searched.append(canon.count())
        return closing(canon, *args, **kwargs)
    monkeypatch.setattr(triangles, "closing_vertices", counted)
    canon = spark.createDataFrame([(1, u, v) for u, v in itertools.combinations(range(-6, 10), 2)], SCHEMA)
    settings = spark.createDataFrame(
        [(1, 1, "color", 2, 3, 1, 5), (2, 1, "independent", 2, 3, 1, 5), (3, 1, "partition", 2, 1, 1, 5), (4, 1, "exact", 2, 1, 1, 5)],
        "setting_id long, graph_id long, method string, colors int, repetitions int, family_id int, salt long")
    hash_rows = spark.createDataFrame([(1, j, 3 + j, 7, 1, 1) for j in range(3)], HASH_ROWS)
    shared = {(r.setting_id, r.run): r.estimate for r in run_estimates(canon, settings, hash_rows).collect()}
    assert searched == [120]
    alone = {(r.setting_id, r.run): r.estimate for r in run_estimates(canon, settings.where("method != 'exact'"), hash_rows).collect()}
    assert shared == alone | {(4, 0): 560}
    assert min(alone.values()) > 0
