"""Result tables that are stored by key and replaced key by key."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.session import materialize
from trisketch.streaming.storage import exists


def replace_partitions(df: DataFrame, path: str, key: str, replaced: DataFrame | None = None) -> DataFrame:
    """Store ``df`` at ``path`` partitioned by ``key``, and return the stored table with the types of ``df``.

    Keys in ``df`` are overwritten and others stay, but for those in ``replaced`` that ``df`` has no
    rows for: their old rows go.
    """
    spark = df.sparkSession
    if replaced is not None and exists(spark, path):
        df = materialize(df, "replacement")
        old = spark.read.schema(df.schema).parquet(path).select(key, F.input_file_name().alias("file"))
        emptied = (old.join(replaced.select(key).distinct(), key, "left_semi")
                   .join(df.select(key).distinct(), key, "left_anti").groupBy(key).agg(F.min("file").alias("file")))
        for row in emptied.collect():
            df.drop(key).limit(0).write.mode("overwrite").parquet(unquote(row["file"]).rsplit("/", 1)[0])
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
