"""Running a job again into the same output replaces what it stored before, with declared types."""

import datetime as dt

from pyspark.sql import functions as F
from streamdata import LINE_SCHEMA, T0, settings

from trisketch.plans.edge_ingest import ingest_edge_files
from trisketch.results import replace_partitions
from trisketch.streaming import jobs
from trisketch.streaming.sources import open_line_stream

EDGE_LINE = "graph_id BIGINT, file_name STRING, line_no BIGINT, line STRING"


def upload(spark, name, *lines):
    return spark.createDataFrame([(1, name, n, line) for n, line in enumerate(lines, 1)], EDGE_LINE)


def test_a_corrected_file_replaces_its_rows(spark, scratch_dir):
    ingest_edge_files(upload(spark, "007", "1,2", "x").union(upload(spark, "a b:%", "bad")), scratch_dir)
    accounts = ingest_edge_files(upload(spark, "007", "1,2", "2,3").union(upload(spark, "a b:%", "4,5")), scratch_dir)
    assert sorted(map(tuple, accounts.collect())) == [(1, "007", 2, 0, 2, 0), (1, "a b:%", 1, 0, 1, 0)]
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 0
    ingest_edge_files(upload(spark, "007", "none"), scratch_dir)
    edges = spark.read.schema("u BIGINT, v BIGINT, file_name STRING").parquet(f"{scratch_dir}/edges")
    assert [tuple(r) for r in edges.collect()] == [(4, 5, "a b:%")]


def test_a_key_that_is_not_replaced_stays(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k BIGINT, x INT")
    replace_partitions(rows, f"{scratch_dir}/t", "k")
    stored = replace_partitions(rows.where("k = 1").withColumn("x", F.lit(11)), f"{scratch_dir}/t", "k", rows.where("k < 3"))
    assert sorted((r.k, r.x) for r in stored.collect()) == [(1, 11), (3, 30)]
    assert dict(stored.dtypes) == {"k": "bigint", "x": "int"}


def test_the_batch_that_reaches_the_threshold_is_read_whole(spark, scratch_dir):
    """One batch of ten lines lies in two files; the threshold falls in the first."""
    rows = [(n, 1, T0, T0, "1") for n in range(10)]
    later = [(100 + n, 1, T0 + dt.timedelta(seconds=n), T0, "1") for n in range(1, 20)]
    for n, part in enumerate([rows[:5], rows[5:], *[[row] for row in later]]):
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/replay/part-{n:03d}")
    stream = open_line_stream(spark, f"{scratch_dir}/replay/part-*", max_files_per_trigger=1)
    admitted = jobs.take_until(spark, stream, settings(spark, [(1, 1, 3, 8, 1, 30, 3, 1, 4)]), f"{scratch_dir}/run")
    assert [r.lines for r in admitted.collect()] == [10]
    assert spark.read.parquet(f"{scratch_dir}/run/ledger").count() < 21
