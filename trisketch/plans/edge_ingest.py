"""Ingest of uploaded edge-list files into typed tables.

Each file's valid lines become a typed edge table, invalid lines go to a
quarantine with their reason, and a per-file account records how many distinct
lines were blank, valid or invalid. Tables are partitioned by file, and re-running a
file replaces its partitions, so a retried upload never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.results import replace_partitions
from trisketch.session import new_run_folder
from trisketch.sources.edge_text import LINE_KEYS, classify_edge_lines
from trisketch.tables import read_table

ACCOUNT_COLUMNS = ["graph_id", "file_name", "lines", "blank", "valid", "invalid"]


def ingest_edge_files(edge_lines: DataFrame, output: str) -> DataFrame:
    """Write ``edges``, ``quarantine`` and ``accounts`` below ``output``; return the accounts of these files.

    A line stored twice (same file and line number) counts once and its edge is
    written once; repeated edges on different lines are all kept.
    """
    classified = classify_edge_lines(edge_lines.dropDuplicates(["file_name", "line_no"]))
    classified = classified.select(*LINE_KEYS, "line", "status", "reason", "u", "v")
    edges = classified.where(F.col("status") == "valid").select(*LINE_KEYS, "u", "v")
    quarantine = classified.where(F.col("status") == "invalid").select(*LINE_KEYS, "line", "reason")
    accounts = classified.groupBy("graph_id", "file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.col("status") == "invalid").alias("invalid"))
    files = edge_lines.select("file_name").distinct()
    replace_partitions(edges, f"{output}/edges", "file_name", files)
    replace_partitions(quarantine, f"{output}/quarantine", "file_name", files)
    stored = replace_partitions(accounts, f"{output}/accounts", "file_name", files)
    return stored.join(files, "file_name", "left_semi").select(*ACCOUNT_COLUMNS)


def edge_file_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every uploaded file of the folder into a fresh output folder."""
    return ingest_edge_files(read_table(spark, folder, "edge_lines"), new_run_folder(spark, "edge_file_ingest"))
