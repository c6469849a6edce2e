"""Validation of all requested runs, and the entry point that runs every valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.plans.settings import validate_settings
from trisketch.plans.stream_queries import StreamTables
from trisketch.plans.triangle_runs import REPORT_COLUMNS, GraphInputs, report_rows
from trisketch.results import replace_partitions
from trisketch.session import new_run_folder
from trisketch.tables import read_table


def setting_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and failed rules of every graph and stream setting."""
    return validate_settings(read_table(spark, folder, "graph_settings"), read_table(spark, folder, "stream_settings"),
                             read_table(spark, folder, "graphs"), read_table(spark, folder, "hash_params"))


def run_all(spark: SparkSession, folder: str, results: str) -> DataFrame:
    """Validate every setting, write a report row for each valid one, and return a status per setting.

    Triangle reports go to ``results/triangle_report`` and stream reports to
    ``results/frequency_report``, both partitioned by setting and overwritten per
    setting, so a rerun replaces rather than appends. Rejected settings write nothing,
    lose what an earlier run stored for them, and do not stop the others.
    """
    verdicts = setting_verdicts(spark, folder)
    graphs = GraphInputs(spark, folder)
    g_rows = report_rows(graphs, graphs.valid_settings(), graphs.canonical()).select(*REPORT_COLUMNS)
    replace_partitions(g_rows, f"{results}/triangle_report", "setting_id", verdicts.where("kind = 'graph'"))
    s_rows = StreamTables(spark, folder).admitted_stats().report()
    replace_partitions(s_rows, f"{results}/frequency_report", "setting_id", verdicts.where("kind = 'stream'"))
    return verdicts.select("kind", "setting_id",
                           F.when(F.col("valid"), F.lit("done")).otherwise(F.lit("rejected")).alias("status"))


def run_all_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid setting into fresh result tables; return each setting's status."""
    return run_all(spark, folder, new_run_folder(spark, "run_all_settings"))
