"""Jobs that keep bounded or open state: any cut into micro-batches and any restart gives the same rows, equal to plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from streamdata import LINE_SCHEMA, T0, settings

from trisketch.operators import triangles
from trisketch.streaming import open_state, summaries
from trisketch.streaming.sources import open_line_stream, open_table_stream

MINUTE, LATE = dt.timedelta(minutes=1), dt.timedelta(minutes=10)


def late_lines(seed=1, many=400):
    """Made-up lines of an hour that arrive up to 15 minutes late, some in the wrong order, some unsent or from a fast clock."""
    rng = random.Random(seed)
    rows = []
    for n in range(many):
        sent = T0 + dt.timedelta(seconds=rng.choice([rng.randint(0, 3600), 60 * rng.randint(0, 60)]))
        delay = dt.timedelta(seconds=rng.choice([0, 1, 30, 540, 600, 601, 659, 660, 900, -90]))
        line = " ".join(str(rng.choice([1, 1, 2, 3, 50, "x"])) for _ in range(rng.randint(0, 3)))
        rows.append((n, rng.randint(1, 2), sent + delay, rng.choice([sent, sent, sent, None]), line))
    return sorted(rows, key=lambda r: (r[2] + dt.timedelta(seconds=rng.choice([0, 0, 0, 1500])), r[0]))


def write_parts(spark, rows, folder, schema, parts):
    for n in range(parts):
        spark.createDataFrame(rows[len(rows) * n // parts:len(rows) * (n + 1) // parts], schema).coalesce(1).write.parquet(f"{folder}/part-{n:03d}")


def items_of(line):
    return [int(t) for t in line.split() if t != "x"]


def found_rows(df):
    return sorted(map(tuple, df.collect()))


def run_cut_and_restarted(spark, scratch_dir, rows, job, schema=LINE_SCHEMA, parts=5, table="stream_lines"):
    """Results of one batch, of several, and of several with a stop after two; the job is called with (stream, folder, budget)."""
    out = []
    for n in (1, parts):
        write_parts(spark, rows, f"{scratch_dir}/in{n}", schema, n)
        stream = lambda: open_table_stream(spark, table, f"{scratch_dir}/in{n}/part-*", max_files_per_trigger=1)
        out.append(job(stream(), f"{scratch_dir}/run{n}", None))
    job(stream(), f"{scratch_dir}/cut", 2)
    out.append(job(stream(), f"{scratch_dir}/cut", None))
    return out


def test_windows(spark, scratch_dir):
    rows, want = late_lines(), Counter()
    for _, stream, arrived, sent, line in rows:
        if sent and (start := sent.replace(second=0)) + MINUTE > arrived - LATE:
            want.update((stream, start, item) for item in items_of(line))
    want = sorted((*key, n) for key, n in want.items())
    for found in run_cut_and_restarted(spark, scratch_dir, rows, lambda s, f, b: open_state.window_frequencies(spark, s, f, b)):
        assert found_rows(found) == want
    for version in (3, 4):
        newest = spark.read.parquet(f"{scratch_dir}/run5/clock/v={version}").first()[0]
        held = spark.read.parquet(f"{scratch_dir}/run5/open/v={version}").collect()
        assert len(held) < len(want) / 2 and all(r.window_start + MINUTE + LATE >= newest for r in held)


def test_sessions(spark, scratch_dir):
    rows, times = late_lines(seed=2), defaultdict(list)
    for _, stream, arrived, sent, line in rows:
        if sent and arrived <= sent + LATE:
            for item in items_of(line):
                times[stream, item].append(sent)
    want = []
    for key, sent in times.items():
        sent.sort()
        cuts = [0, *(n for n in range(1, len(sent)) if sent[n] - sent[n - 1] > MINUTE), len(sent)]
        want += [(*key, sent[a], sent[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
    for found in run_cut_and_restarted(spark, scratch_dir, rows, lambda s, f, b: open_state.item_sessions(spark, s, f, budget=b)):
        assert found_rows(found) == sorted(want)


SETTINGS = [(1, 1, 3, 8, 1, 1000, 3, 1, None), (2, 1, 2, 1, 5, 10, 2, 1, 40), (3, 2, 5, 40, -50, 50, 4, 1, 25), (4, 2, 5, 4, 5000, 6000, 4, 1, None)]


def skewed_lines(seed=4, many=3000):
    rng = random.Random(seed)
    return [(n, rng.randint(1, 2), T0 + dt.timedelta(seconds=n // 50), T0, str(rng.choice([7, 7, 7, 9, rng.randint(1, 12), rng.randint(-60, 900)])))
            for n in range(many)]


def test_frequent_items_stay_within_their_bounds(spark, scratch_dir):
    rows = skewed_lines()
    runs = run_cut_and_restarted(spark, scratch_dir, rows, lambda s, f, b: summaries.bounded_heavy_hitters(spark, s, settings(spark, SETTINGS), f, b))
    for found in map(found_rows, runs):
        for setting, stream, _, width, lo, hi, *_ in SETTINGS:
            freqs = Counter(int(r[4]) for r in rows if r[1] == stream and lo <= int(r[4]) <= hi)
            n, mine = sum(freqs.values()), {item: (low, high) for s, item, low, high in found if s == setting}
            assert len(mine) <= width and {i for i, f in freqs.items() if f > n / width} <= set(mine)
            assert all(0 <= low <= freqs[i] <= high and freqs[i] and high - low <= n / width for i, (low, high) in mine.items())


def test_quantiles_stay_within_their_bounds(spark, scratch_dir):
    rows = skewed_lines(seed=6, many=20000)
    runs = run_cut_and_restarted(spark, scratch_dir, rows, lambda s, f, b: summaries.item_quantiles(spark, s, settings(spark, SETTINGS), f, b))
    for found in map(found_rows, runs):
        assert {r[0] for r in found} == {1, 2, 3}
        for setting, stream, _, _, lo, hi, *_ in SETTINGS[:3]:
            items = [int(r[4]) for r in rows if r[1] == stream and lo <= int(r[4]) <= hi]
            mine = [r[1:] for r in found if r[0] == setting]
            assert [p for p, *_ in mine] == list(range(1, 100)) and mine == sorted(mine, key=lambda r: (r[1], r[2]))
            for percent, item, up_to in mine:
                below, reached = sum(i < item for i in items), sum(i <= item for i in items)
                assert lo <= item <= hi and below <= (percent + 1) / 100 * len(items) and reached >= (percent - 1) / 100 * len(items)
                assert abs(up_to - reached) <= len(items) / 100


EDGE_LINES = "graph_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
