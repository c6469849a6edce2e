"""Validation of requested runs.

Every triangle and stream run is described by a row of a settings table. Rows are
checked before any job uses them; a rejected row names the rule it broke and never
stops the other runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAPH_METHODS = ("color", "independent", "partition", "exact")


def _hash_rows_present(settings: DataFrame, hash_params: DataFrame, needed: str) -> DataFrame:
    """Per setting: whether hash rows j = 0..needed-1 of its family all exist."""
    rows = hash_params.select("family_id", "j").distinct()
    wanted = settings.select("setting_id", "family_id", F.col(needed).alias("_needed"))
    inside = (wanted["family_id"] == rows["family_id"]) & (rows["j"] >= 0) & (rows["j"] < wanted["_needed"])
    joined = wanted.join(rows, inside, "left")
    counts = joined.groupBy("setting_id").agg(F.first("_needed").alias("_needed"), F.count(rows["j"]).alias("_found"))
    return counts.select("setting_id", (F.col("_found") == F.col("_needed")).alias("hash_rows_ok"))


def _reason(rules: list[tuple[Column, str]]) -> Column:
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(text)) for ok, text in rules]
    reason = F.concat_ws("; ", *failed)
    return F.when(reason == "", F.lit(None).cast("string")).otherwise(reason)


def check_graph_settings(graph_settings: DataFrame, graphs: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Graph settings with ``valid`` and ``reason`` added."""
    known = graphs.select("graph_id", F.lit(True).alias("graph_known")).distinct()
    rows = _hash_rows_present(graph_settings, hash_params, "repetitions")
    s = graph_settings.join(known, "graph_id", "left").join(rows, "setting_id", "left")
    reason = _reason([
        (F.col("method").isin(*GRAPH_METHODS), "method must be one of color, independent, partition, exact"),
        (F.col("colors") >= 1, "colors must be at least 1"),
        (F.col("repetitions") >= 1, "repetitions must be at least 1"),
        (F.col("graph_known"), "graph_id is not a registered graph"),
        (F.col("hash_rows_ok"), "hash family lacks rows 0..repetitions-1"),
    ])
    return (s.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
            .drop("graph_known", "hash_rows_ok"))


def check_stream_settings(stream_settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Stream settings with ``valid`` and ``reason`` added."""
    rows = _hash_rows_present(stream_settings, hash_params, "depth")
    s = stream_settings.join(rows, "setting_id", "left")
    reason = _reason([
        (F.col("depth") >= 1, "depth must be at least 1"),
        (F.col("hash_rows_ok"), "hash family lacks rows 0..depth-1"),
        (F.col("width") >= 1, "width must be at least 1"),
        (F.col("lo") <= F.col("hi"), "lo must not exceed hi"),
        (F.col("top_k") >= 1, "top_k must be at least 1"),
        (F.col("stop_after").isNull() | (F.col("stop_after") >= 1), "stop_after must be null or at least 1"),
    ])
    return s.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("hash_rows_ok")


def validate_settings(graph_settings: DataFrame, stream_settings: DataFrame, graphs: DataFrame,
                      hash_params: DataFrame) -> DataFrame:
    """One verdict row per graph and stream setting: kind, setting_id, valid, reason."""
    g = check_graph_settings(graph_settings, graphs, hash_params)
    s = check_stream_settings(stream_settings, hash_params)
    cols = ["kind", "setting_id", "valid", "reason"]
    return (g.select(F.lit("graph").alias("kind"), "setting_id", "valid", "reason").select(*cols)
            .unionByName(s.select(F.lit("stream").alias("kind"), "setting_id", "valid", "reason")))


def valid_graph_settings(graph_settings: DataFrame, graphs: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Graph settings that pass every rule."""
    return check_graph_settings(graph_settings, graphs, hash_params).where("valid").drop("valid", "reason")


def valid_stream_settings(stream_settings: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Stream settings that pass every rule."""
    return check_stream_settings(stream_settings, hash_params).where("valid").drop("valid", "reason")
