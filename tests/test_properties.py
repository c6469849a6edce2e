"""Property tests: exact counts equal brute force on random dirty graphs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from test_graph_cases import SCHEMA, brute_force

from trisketch.operators import coloring, graph, triangles

ids = st.one_of(st.integers(-12, 12), st.sampled_from([8191, 16382, -(2 ** 63), 2 ** 63 - 1]))
rows = st.lists(st.tuples(st.sampled_from([1, 2]), st.one_of(st.none(), ids), ids), max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, colors=st.integers(1, 5), a=st.integers(1, 8190), b=st.integers(0, 8190))
def test_counts_equal_brute_force(spark, rows, colors, a, b):
    truth = brute_force(rows)
    edges = graph.canonical_edges(spark.createDataFrame(rows, SCHEMA))
    found = {r.graph_id: r.triangles for r in triangles.triangle_count(edges, hot_floor=0).collect()}
    assert {g: found.get(g, 0) for g in truth} == truth
    replicated = coloring.replicate_by_color_triple(edges, colors, a, b)
    per_group = triangles.triangles_in_triple_groups(replicated, colors, a, b, hot_floor=0)
    two_round = {r.graph_id: r.t for r in per_group.groupBy("graph_id").agg(F.sum("triangles").alias("t")).collect()}
    assert {g: two_round.get(g, 0) for g in truth} == truth
