"""Strict parsing of edge lines and stream tokens."""

from trisketch.operators.graph import canonical_edges
from trisketch.sources.item_text import dedupe_stream_lines, invalid_stream_tokens, parse_items


def test_stream_tokens(spark):
    # Made-up stream lines: padding, signs, several items, and junk tokens.
    lines = [
        (1, "7"), (2, " +7\t"), (3, "007 -12  5 "), (4, ""), (5, "   "), (6, "abc 3"),
        (7, "1.5 0x1F 1_000 1,000 ٣"), (8, "99999999999999999999 -9223372036854775808"),
    ]
    df = spark.createDataFrame([(s, 1, None, None, line) for s, line in lines],
                               "seq BIGINT, stream_id INT, batch_time TIMESTAMP, sent_at TIMESTAMP, line STRING")
    items = sorted((r.seq, r.pos, r.item) for r in parse_items(df).collect())
    assert items == [(1, 1, 7), (2, 1, 7), (3, 1, 7), (3, 2, -12), (3, 3, 5), (6, 2, 3), (8, 2, -9223372036854775808)]
    bad = sorted((r.seq, r.pos, r.token) for r in invalid_stream_tokens(df).collect())
    assert bad == [(6, 1, "abc"), (7, 1, "1.5"), (7, 2, "0x1F"), (7, 3, "1_000"), (7, 4, "1,000"), (7, 5, "٣"),
                   (8, 1, "99999999999999999999")]


def test_dedupe_keeps_earliest_delivery(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1, 8, 0, 0)
    rows = [(1, 1, t0 + dt.timedelta(seconds=40), t0, "5"), (1, 1, t0, t0, "5"), (1, 1, t0, t0, "5"),
            (2, 1, t0, None, "6"), (1, 2, t0, t0, "7")]
    df = spark.createDataFrame(rows, "seq BIGINT, stream_id INT, batch_time TIMESTAMP, sent_at TIMESTAMP, line STRING")
    got = {(r.stream_id, r.seq): (r.batch_time, r.deliveries) for r in dedupe_stream_lines(df).collect()}
    assert got == {(1, 1): (t0, 3), (1, 2): (t0, 1), (2, 1): (t0, 1)}


def test_text_item_stream_lands_every_line(spark, scratch_dir):
    import os

    from trisketch.sources.item_text import parse_items
    from trisketch.streaming.jobs import land_stream
    from trisketch.streaming.sources import open_text_stream

    # Made-up item lines in two text files.
    os.makedirs(f"{scratch_dir}/items")
    with open(f"{scratch_dir}/items/1.txt", "w") as f:
        f.write("7\n 7 12\nx\n")
    with open(f"{scratch_dir}/items/2.txt", "w") as f:
        f.write("-3\n\n")
    stream = open_text_stream(spark, f"{scratch_dir}/items", stream_id=5)
    land_stream(stream, f"{scratch_dir}/landing", f"{scratch_dir}/ck")
    landed = spark.read.parquet(f"{scratch_dir}/landing")
    assert landed.count() == 5
    assert sorted(r.item for r in parse_items(landed).collect()) == [-3, 7, 7, 12]
