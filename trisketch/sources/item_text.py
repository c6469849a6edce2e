"""Integer items from stream text lines.

A line's tokens are its maximal runs of characters other than ASCII space and tab.
A token is an item when it is an optional sign and ASCII digits within signed
64-bit range ('7', '+7', '007' are the same item); other tokens are invalid and are
kept apart for the quarantine. Positions count all tokens of the line, from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.parsing import strict_long

LINE_COLUMNS = ["seq", "stream_id", "batch_time"]


def tokens(line):
    """The non-empty space/tab separated tokens of ``line`` as an array."""
    trimmed = F.trim(line, F.lit(" \t"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t]+", -1))


def line_tokens(lines: DataFrame, keep=LINE_COLUMNS) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 1-based ``pos``, ``token`` and ``item`` (NULL if invalid)."""
    exploded = lines.select(*keep, F.posexplode(tokens(F.col("line"))).alias("pos", "token"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "token",
                           strict_long(F.col("token")).alias("item"))


def parse_items(lines: DataFrame, keep=LINE_COLUMNS) -> DataFrame:
    """One row per valid token: ``keep`` columns, ``pos`` and ``item``."""
    return line_tokens(lines, keep).where(F.col("item").isNotNull()).select(*keep, "pos", "item")


def invalid_stream_tokens(lines: DataFrame, keep=LINE_COLUMNS) -> DataFrame:
    """One row per invalid token occurrence, verbatim."""
    return line_tokens(lines, keep).where(F.col("item").isNull()).select(*keep, "pos", "token")


def line_token_counts(lines: DataFrame) -> DataFrame:
    """Per line: number of tokens and of valid tokens, computed without exploding."""
    toks = tokens(F.col("line"))
    valid = F.size(F.filter(toks, lambda t: strict_long(t).isNotNull()))
    return lines.withColumn("n_tokens", F.size(toks)).withColumn("n_items", valid)


def dedupe_stream_lines(lines: DataFrame) -> DataFrame:
    """Each sent line once: the earliest delivery per (stream_id, seq), with its delivery count."""
    first = F.min_by(F.struct("batch_time", "sent_at", "line"), "batch_time")
    return (lines.groupBy("stream_id", "seq")
            .agg(first.alias("_first"), F.count("*").alias("deliveries"))
            .select("seq", "stream_id", "_first.batch_time", "_first.sent_at", "_first.line", "deliveries"))
