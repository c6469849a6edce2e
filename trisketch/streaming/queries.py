"""Streaming runs over the ``stream_lines`` table of a folder, replayed as a stream.

Each function starts a fresh run below the checkpoint root, drains the table through
the streaming job and returns the job's final result.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.plans.settings import valid_stream_settings
from trisketch.session import new_run_folder, pin_small
from trisketch.streaming import jobs, open_state, summaries, uploads
from trisketch.streaming.sources import open_line_stream, open_socket_stream, open_table_stream
from trisketch.tables import read_table, table_path


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return open_line_stream(spark, table_path(folder, "stream_lines"))


def _settings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    hash_params = read_table(spark, folder, "hash_params")
    settings = pin_small(valid_stream_settings(read_table(spark, folder, "stream_settings"), hash_params))
    return settings, hash_params


def landed_stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land every stream row unchanged through the streaming file sink."""
    run = new_run_folder(spark, "landing")
    jobs.land_stream(_stream(spark, folder), f"{run}/landing", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/landing").select("seq", "stream_id", "batch_time", "sent_at", "line")


def streamed_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every batch, from a per-epoch ledger."""
    return jobs.record_batch_sizes(spark, _stream(spark, folder), new_run_folder(spark, "batch_sizes"))


def streamed_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Batches admitted per setting, decided from the streaming ledger."""
    settings, _ = _settings(spark, folder)
    return jobs.take_until(spark, _stream(spark, folder), settings, new_run_folder(spark, "take_until"))


def streamed_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative lengths per setting kept in streaming state."""
    settings, _ = _settings(spark, folder)
    return jobs.running_lengths(spark, _stream(spark, folder), settings, new_run_folder(spark, "running_lengths"))


def streamed_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative exact histogram per setting kept in streaming state."""
    settings, _ = _settings(spark, folder)
    return jobs.running_frequencies(spark, _stream(spark, folder), settings,
                                    new_run_folder(spark, "running_frequencies"))


def streamed_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative signed and unsigned sketches kept in bounded streaming state."""
    settings, hash_params = _settings(spark, folder)
    return jobs.running_sketch(spark, _stream(spark, folder), settings, hash_params,
                               new_run_folder(spark, "running_sketch"))


def upserted_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-stream item table kept current by merging each micro-batch."""
    run = new_run_folder(spark, "frequency_table")
    return jobs.upsert_frequency_table(spark, _stream(spark, folder), f"{run}/table", run)


def streamed_item_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch line, item and invalid-token counts of a streaming ingest."""
    return jobs.ingest_items(spark, _stream(spark, folder), new_run_folder(spark, "item_ingest"))


def merged_batch_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch sketches merged cell by cell into one stored sketch per setting."""
    settings, hash_params = _settings(spark, folder)
    return jobs.merge_batch_sketches(spark, _stream(spark, folder), settings, hash_params,
                                     new_run_folder(spark, "sketch_merge"))


def streamed_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole thresholded sketch run; its final report."""
    settings, hash_params = _settings(spark, folder)
    return jobs.stream_sketch_run(spark, _stream(spark, folder), settings, hash_params,
                                  new_run_folder(spark, "stream_sketch_job"))


def streamed_count_min_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-stream Count-Min run; its final report."""
    settings, hash_params = _settings(spark, folder)
    return jobs.stream_count_min_run(spark, _stream(spark, folder), settings, hash_params,
                                     new_run_folder(spark, "stream_count_min_job"))


def uploaded_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """What every uploaded edge file adds to its graph's triangles, and their number so far."""
    stream = open_table_stream(spark, "edge_lines", table_path(folder, "edge_lines"))
    return uploads.count_uploaded_triangles(spark, stream, new_run_folder(spark, "edge_uploads"))


def window_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Item frequencies per stream and minute of sending time, late lines included."""
    return open_state.window_frequencies(spark, _stream(spark, folder), new_run_folder(spark, "window_frequencies"))


def item_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each item was active: its bursts of occurrences, with pauses of more than a minute between them."""
    return open_state.item_sessions(spark, _stream(spark, folder), new_run_folder(spark, "item_sessions"))


def bounded_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent item with bounds on its frequency, from summaries of fixed size."""
    settings, _ = _settings(spark, folder)
    return summaries.bounded_heavy_hitters(spark, _stream(spark, folder), settings, new_run_folder(spark, "heavy_hitters"))


def item_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles and cumulative counts of item values, from mergeable sketches."""
    settings, _ = _settings(spark, folder)
    return summaries.item_quantiles(spark, _stream(spark, folder), settings, new_run_folder(spark, "item_quantiles"))


def socket_sketch_run(spark: SparkSession, folder: str, host: str, port: int, stream_id: int,
                      stop: threading.Event | None = None, processing_time: str = "1 second") -> DataFrame:
    """The thresholded sketch run over a live text socket, one micro-batch per ``processing_time``.

    Uses the valid settings of ``stream_id`` from ``folder``; runs until every one of
    them has reached its stop threshold or ``stop`` is set, then reports. A socket
    cannot replay, so a restart after a failure starts from new lines.
    """
    settings, hash_params = _settings(spark, folder)
    mine = pin_small(settings.where(F.col("stream_id") == stream_id))
    stream = open_socket_stream(spark, host, port, stream_id)
    return jobs.stream_sketch_run(spark, stream, mine, hash_params, new_run_folder(spark, "socket_sketch_job"),
                                  processing_time=processing_time, stop=stop)
