"""Triangle counts of uploaded graphs, kept current as their edge files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.partitioning import at_least_cores
from trisketch.operators.graph import canonical_edges
from trisketch.operators.new_triangles import new_triangles
from trisketch.sources.edge_text import read_edges
from trisketch.streaming.runner import EpochBudget, run_foreach_batch
from trisketch.streaming.storage import EpochStore

FILE = ["graph_id", "file_name"]


def count_uploaded_triangles(spark: SparkSession, stream: DataFrame, folder: str, budget: int | None = None) -> DataFrame:
    """new_edges, new_triangles and triangles so far for every graph and uploaded file.

    ``stream`` delivers edge lines, whole files in the order of their names. Each epoch stores the
    edges that the graph didn't have and what its files added; edges of earlier epochs are only
    read. A file that comes again finds all its edges stored and adds nothing, and an epoch that
    runs again replaces what it wrote.
    """
    store, spend = EpochStore(spark, folder), EpochBudget(budget)
    edge = "graph_id BIGINT, u BIGINT, v BIGINT, file_name STRING"

    def handle(batch: DataFrame, epoch: int) -> None:
        spend.spend()
        old = store.read("edges", edge).where(F.col("epoch") < epoch).select("graph_id", "u", "v")
        typed = read_edges(at_least_cores(batch))
        first = canonical_edges(typed, FILE).groupBy("graph_id", "u", "v").agg(F.min("file_name").alias("file_name"))
        store.write("edges", first.join(old, ["graph_id", "u", "v"], "left_anti"), epoch)
        new = spark.read.schema(edge).parquet(f"{store.path('edges')}/epoch={epoch}")
        zero = F.lit(0).cast("long")
        added = (batch.select(*FILE).distinct().join(new.groupBy(*FILE).agg(F.count("*").alias("new_edges")), FILE, "left")
                 .join(new_triangles(old, new, "file_name"), FILE, "left")
                 .select(*FILE, F.coalesce("new_edges", zero).alias("new_edges"), F.coalesce("new_triangles", zero).alias("new_triangles")))
        store.write("files", added, epoch)
        store.commit(epoch)

    run_foreach_batch(stream, handle, f"{folder}/_checkpoint")
    files = (store.read("files", "graph_id BIGINT, file_name STRING, new_edges BIGINT, new_triangles BIGINT")
             .groupBy(*FILE).agg(F.sum("new_edges").alias("new_edges"), F.sum("new_triangles").alias("new_triangles")))
    so_far = Window.partitionBy("graph_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return files.withColumn("triangles", F.sum("new_triangles").over(so_far))
