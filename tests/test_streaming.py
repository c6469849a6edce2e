"""Streaming jobs equal their batch counterparts, and survive interruption and restart."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from streamdata import LINE_SCHEMA, T0, hash_params, settings

from trisketch.plans.stream_queries import StreamStats, admitted_batches, batch_sizes
from trisketch.streaming import jobs
from trisketch.streaming.sources import open_line_stream
from trisketch.streaming.storage import ParameterMismatch

SETTINGS = [(1, 1, 3, 8, 1, 30, 3, 1, None), (2, 1, 2, 4, 5, 10, 2, 1, 40), (3, 2, 5, 16, -50, 50, 4, 1, 25)]


def made_up_lines(n_batches=12, seed=3):
    """Two streams, several lines per one-second batch, some multi-item and junk lines."""
    rng = random.Random(seed)
    rows, seq = [], 0
    for b in range(n_batches):
        for stream in (1, 2):
            for _ in range(rng.randint(0, 6)):
                seq += 1
                kind = rng.random()
                if kind < 0.1:
                    line = "junk"
                elif kind < 0.25:
                    line = " ".join(str(rng.randint(-60, 60)) for _ in range(rng.randint(2, 4)))
                else:
                    line = str(rng.choice([1, 1, 1, 2, 3, rng.randint(-60, 60)]))
                rows.append((seq, stream, T0 + dt.timedelta(seconds=b), T0, line))
    return rows


def write_replay(spark, rows, folder, per_file=3):
    """One parquet file per group of batches, written in time order."""
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    times = sorted({r[2] for r in rows})
    for n in range(0, len(times), per_file):
        chunk = times[n:n + per_file]
        df.where(F.col("batch_time").isin(chunk)).coalesce(1).write.parquet(f"{folder}/part-{n:04d}")
    return df


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch(spark, scratch_dir):
    rows = made_up_lines()
    lines = write_replay(spark, rows, f"{scratch_dir}/replay")
    s = settings(spark, SETTINGS)
    hp = hash_params(spark)
    stream = lambda: open_line_stream(spark, f"{scratch_dir}/replay/part-*", max_files_per_trigger=1)
    batch = StreamStats(lines, s, hp)
    assert sorted_rows(jobs.running_lengths(spark, stream(), s, f"{scratch_dir}/len")) == sorted_rows(batch.lengths)
    assert sorted_rows(jobs.running_frequencies(spark, stream(), s, f"{scratch_dir}/freq")) == sorted_rows(batch.freqs)
    cells = jobs.running_sketch(spark, stream(), s, hp, f"{scratch_dir}/sk")
    want = (batch.signed.withColumn("kind", F.lit("signed"))
            .unionByName(batch.unsigned.withColumn("kind", F.lit("unsigned"))))
    cols = ["setting_id", "kind", "j", "bucket", "counter"]
    assert sorted_rows(cells.select(*cols)) == sorted_rows(want.select(*cols))
    merged = jobs.merge_batch_sketches(spark, stream(), s, hp, f"{scratch_dir}/merge")
    assert sorted_rows(merged.select(*cols)) == sorted_rows(want.select(*cols))
    sizes = jobs.record_batch_sizes(spark, stream(), f"{scratch_dir}/sizes")
    assert sorted_rows(sizes) == sorted_rows(batch_sizes(lines))
    admitted = jobs.take_until(spark, stream(), s, f"{scratch_dir}/take")
    assert sorted_rows(admitted) == sorted_rows(admitted_batches(batch_sizes(lines), s))


def test_restart_gives_the_same_report(spark, scratch_dir):
    rows = made_up_lines(seed=5)
    lines = write_replay(spark, rows, f"{scratch_dir}/replay", per_file=2)
    s = settings(spark, SETTINGS)
    hp = hash_params(spark)
    stream = lambda: open_line_stream(spark, f"{scratch_dir}/replay/part-*", max_files_per_trigger=1)
    whole = jobs.stream_sketch_run(spark, stream(), s, hp, f"{scratch_dir}/whole")
    assert jobs.stream_sketch_run(spark, stream(), s, hp, f"{scratch_dir}/cut", budget=2) is None
    # Simulate a crash half way through the next epoch: a stray output partition.
    spark.createDataFrame([(1, T0, 1, 999)], "stream_id INT, batch_time TIMESTAMP, item BIGINT, freq BIGINT") \
        .write.mode("overwrite").parquet(f"{scratch_dir}/cut/histograms/epoch=2")
    resumed = jobs.stream_sketch_run(spark, stream(), s, hp, f"{scratch_dir}/cut")
    assert sorted_rows(resumed) == sorted_rows(whole)
    cutoffs = __import__("trisketch.plans.stream_queries", fromlist=["x"]).cutoffs_of(
        admitted_batches(batch_sizes(lines), s), s)
    batch = StreamStats(lines, s, hp, cutoffs).report()
    assert sorted_rows(resumed) == sorted_rows(batch.select(*resumed.columns))


def test_restart_with_other_hash_rows_is_refused(spark, scratch_dir):
    rows = made_up_lines(seed=8)
    write_replay(spark, rows, f"{scratch_dir}/replay")
    s = settings(spark, SETTINGS)
    stream = lambda: open_line_stream(spark, f"{scratch_dir}/replay/part-*", max_files_per_trigger=1)
    jobs.running_sketch(spark, stream(), s, hash_params(spark), f"{scratch_dir}/sk", budget=1)
    other = hash_params(spark).withColumn("a", F.col("a") + 1)
    with pytest.raises(ParameterMismatch):
        jobs.running_sketch(spark, stream(), s, other, f"{scratch_dir}/sk")


def test_upsert_merges_each_batch_once(spark, scratch_dir):
    rows = made_up_lines(seed=9)
    lines = write_replay(spark, rows, f"{scratch_dir}/replay")
    stream = lambda: open_line_stream(spark, f"{scratch_dir}/replay/part-*", max_files_per_trigger=1)
    table = f"{scratch_dir}/table"
    jobs.upsert_frequency_table(spark, stream(), table, f"{scratch_dir}/job", budget=2)
    final = jobs.upsert_frequency_table(spark, stream(), table, f"{scratch_dir}/job")
    from trisketch.sources.item_text import parse_items
    want = parse_items(lines).groupBy("stream_id", "item").agg(
        F.count("*").alias("freq"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))
    assert sorted_rows(final) == sorted_rows(want.select(*final.columns))


def test_run_stops_once_every_threshold_is_reached(spark, scratch_dir):
    rows = made_up_lines(n_batches=30, seed=11)
    lines = write_replay(spark, rows, f"{scratch_dir}/replay", per_file=1)
    s = settings(spark, [(1, 1, 3, 8, 1, 30, 3, 1, 10), (2, 2, 2, 4, 5, 10, 2, 1, 6)])
    stream = open_line_stream(spark, f"{scratch_dir}/replay/part-*", max_files_per_trigger=1)
    admitted = jobs.take_until(spark, stream, s, f"{scratch_dir}/take")
    assert sorted_rows(admitted) == sorted_rows(admitted_batches(batch_sizes(lines), s))
    from trisketch.streaming.storage import EpochStore
    assert len(EpochStore(spark, f"{scratch_dir}/take").committed()) < 30
