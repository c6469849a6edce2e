"""Clustering, trusses, communities and components against brute force on small graphs."""

import itertools
import random

import pytest

from trisketch.operators import components
from trisketch.operators.components import connected_components
from trisketch.operators.graph import canonical_edges

EDGES = "graph_id BIGINT, u BIGINT, v BIGINT"


def small_graphs():
    """Random graphs of several densities, a clique, two triangles that share a vertex, a long path, and dirty rows."""
    rng = random.Random(12)
    rows = [(g, rng.randint(-n, n), rng.randint(-n, n)) for g, (n, m) in enumerate([(6, 40), (15, 90), (30, 120), (9, 60)]) for _ in range(m)]
    rows += [(10, a, b) for a, b in itertools.combinations(range(7), 2)] + [(10, 0, 9), (10, 3, 0), (10, 5, 5), (10, None, 1)]
    rows += [(11, 1, 2), (11, 2, 3), (11, 1, 3), (11, 3, 4), (11, 4, 5), (11, 3, 5)]
    rows += [(12, n, n + 1) for n in range(300)] + [(12, 1000, -5), (13, 4, 4)]
    return rows


def simple(rows):
    graphs = {}
    for g, u, v in rows:
        if u is not None and v is not None and u != v:
            graphs.setdefault(g, set()).add((min(u, v), max(u, v)))
    return graphs


def neighbours(edges):
    near = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    return near


def triangles_of(edges):
    near = neighbours(edges)
    return [(u, v, w) for u, v in edges for w in near[u] & near[v] if w > v]


@pytest.fixture(scope="module")
def canon(spark):
    return canonical_edges(spark.createDataFrame(small_graphs(), EDGES))


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_rounds_know_nodes_by_numbers(spark, monkeypatch):
    types, store = [], components.materialize

    def noted(df, label):
        if label in ("links", "moves"):
            types.extend(kind for _, kind in df.dtypes)
        return store(df, label)
    monkeypatch.setattr(components, "materialize", noted)
    links = spark.createDataFrame([("b", "a"), ("b", "d"), ("x", "y")], "a string, b string")
    assert {r.node: r.component for r in connected_components(links).collect()} == {"a": "a", "b": "a", "d": "a", "x": "x", "y": "x"}
    assert set(types) == {"bigint"}


def test_numbered_nodes_are_not_numbered_again(spark, monkeypatch):
    labels, store = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, label: labels.append(label) or store(df, label))
    links = spark.createDataFrame([(9, 4), (9, -7), (2, 3), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {9: -7, 4: -7, -7: -7, 2: 2, 3: 2}
    assert "links" in labels and "nodes" not in labels
