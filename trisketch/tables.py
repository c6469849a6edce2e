"""Declared schemas of the input tables and a reader that applies them.

Graphs are integer edge lists (``edges``) or raw uploaded text (``edge_lines``); item
streams arrive as text lines (``stream_lines``). Three small tables describe hash
rows and the requested runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "graphs": "graph_id BIGINT, name STRING, form STRING, description STRING, registered_at TIMESTAMP_NTZ",
    "edges": "graph_id BIGINT, u BIGINT, v BIGINT",
    "edge_lines": "graph_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "stream_lines": "seq BIGINT, stream_id INT, batch_time TIMESTAMP_NTZ, sent_at TIMESTAMP_NTZ, line STRING",
    "hash_params": "family_id INT, j INT, a INT, b INT, ga INT, gb INT",
    "graph_settings": ("setting_id BIGINT, graph_id BIGINT, method STRING, colors INT, repetitions INT, "
                       "family_id INT, salt BIGINT"),
    "stream_settings": ("setting_id BIGINT, stream_id INT, depth INT, width INT, lo BIGINT, hi BIGINT, "
                        "top_k INT, family_id INT, stop_after BIGINT"),
}

# Columns stored as zone-less timestamps; they are exposed as session timestamps (the session runs in UTC).
_TIMESTAMPS = {"graphs": ["registered_at"], "stream_lines": ["batch_time", "sent_at"]}

STREAM_LINE_SCHEMA = "seq BIGINT, stream_id INT, batch_time TIMESTAMP, sent_at TIMESTAMP, line STRING"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def normalise(name: str, df: DataFrame) -> DataFrame:
    """Cast stored zone-less timestamps to session timestamps."""
    cols = _TIMESTAMPS.get(name, [])
    if not cols:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in cols else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return normalise(name, df)
