"""Plan shape: no Python evaluation, no cartesian products, pruned scans."""

import os

from oracle import data_dir

from trisketch.operators import frequency
from trisketch.plans import graph_queries, stream_queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_nodes(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    for df in (graph_queries.triangles_per_graph(spark, folder), stream_queries.admitted_frequency_report(spark, folder),
               stream_queries.top_items_with_estimates(spark, folder)):
        plan = plan_of(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
            assert node not in plan


def test_scans_read_only_needed_columns(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    stats = stream_queries.StreamTables(spark, folder).stats()
    plan = plan_of(frequency.item_frequencies(stats.in_range))
    assert "ReadSchema: struct<stream_id:int,line:string>" in plan
