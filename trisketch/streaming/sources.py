"""Streaming sources of item lines.

A replayable source is a folder (or a single file) of parquet rows shaped like
``stream_lines``; a live source is a text socket, as item senders often use. Both
yield (seq, stream_id, batch_time, sent_at, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.streaming.storage import is_file
from trisketch.tables import SCHEMAS, normalise


def open_table_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet rows at ``path`` (a folder of files, or one file) with the declared schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, file = path.rstrip("/").rsplit("/", 1)
        # A one-file glob makes the file source watch exactly this file.
        reader = reader.option("basePath", parent)
        path = f"{parent}/{file[:-1]}[{file[-1]}]"
    return normalise(name, reader.parquet(path))


def open_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream item lines from parquet rows shaped like ``stream_lines``."""
    return open_table_stream(spark, "stream_lines", path, max_files_per_trigger)


def open_socket_stream(spark: SparkSession, host: str, port: int, stream_id: int) -> DataFrame:
    """Stream text lines from a socket; each line's micro-batch time is its arrival second.

    The socket source cannot replay after a failure, so runs on it are at-most-once;
    use a replayable source where exactness across restarts matters.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.lit(None).cast("long").alias("seq"), F.lit(stream_id).cast("int").alias("stream_id"),
                      F.date_trunc("second", F.current_timestamp()).alias("batch_time"),
                      F.lit(None).cast("timestamp").alias("sent_at"), F.col("value").alias("line"))


def open_text_stream(spark: SparkSession, path: str, stream_id: int,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream plain text files of item lines from a folder, as new files arrive.

    Each line becomes a row of the item stream; its micro-batch time is the second
    the batch is read, and ``seq`` is NULL (text files carry no sender numbering).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(path)
    return raw.select(F.lit(None).cast("long").alias("seq"), F.lit(stream_id).cast("int").alias("stream_id"),
                      F.date_trunc("second", F.current_timestamp()).alias("batch_time"),
                      F.lit(None).cast("timestamp").alias("sent_at"), F.col("value").alias("line"))
