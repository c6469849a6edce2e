"""Small made-up streams and settings shared by the stream tests."""

import datetime as dt

LINE_SCHEMA = "seq BIGINT, stream_id INT, batch_time TIMESTAMP, sent_at TIMESTAMP, line STRING"
SETTING_SCHEMA = ("setting_id BIGINT, stream_id INT, depth INT, width INT, lo BIGINT, hi BIGINT, top_k INT, "
                  "family_id INT, stop_after BIGINT")
HASH_SCHEMA = "family_id INT, j INT, a INT, b INT, ga INT, gb INT"
T0 = dt.datetime(2026, 1, 1, 8, 0, 0)
# Hash rows of family 1 (a, b for buckets; ga, gb for signs).
HASH_ROWS = [(1, 0, 1237, 4519, 2711, 101), (1, 1, 3571, 911, 6007, 7331), (1, 2, 5407, 2903, 433, 5099),
             (1, 3, 7019, 6151, 4861, 1789), (1, 4, 2027, 7793, 7459, 3307)]


def three_batches(spark):
    """Batches [1, 1, 2, 9], [1, 3, 3, 0], [1, 2, 5] of stream 1, one item per line."""
    batches = [[1, 1, 2, 9], [1, 3, 3, 0], [1, 2, 5]]
    rows, seq = [], 0
    for n, items in enumerate(batches):
        for x in items:
            seq += 1
            rows.append((seq, 1, T0 + dt.timedelta(seconds=n), T0, str(x)))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def settings(spark, rows):
    return spark.createDataFrame(rows, SETTING_SCHEMA)


def hash_params(spark):
    return spark.createDataFrame(HASH_ROWS, HASH_SCHEMA)
