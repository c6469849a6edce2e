"""Idempotent storage for streaming jobs.

``foreachBatch`` may run an epoch again after a failure, so every output is written
to a partition named by its epoch (overwritten on a rerun) and the epoch is marked
committed only after all its outputs exist. Readers take committed epochs only.
Upserted tables are kept as versions: version N is built from the last committed
version before N, so a rerun of epoch N merges its batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    fs, p = _path(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing file."""
    fs, p = _path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class EpochStore:
    """Per-epoch tables of one streaming run below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/epoch={epoch}")

    def read_epoch(self, name: str, epoch: int) -> DataFrame:
        """The rows one epoch wrote to ``name`` (committed or not)."""
        return self.spark.read.parquet(f"{self.path(name)}/epoch={epoch}")

    def commit(self, epoch: int) -> None:
        marker = self.spark.createDataFrame([(epoch,)], "committed LONG")
        marker.write.mode("overwrite").parquet(f"{self.path('_commits')}/epoch={epoch}")

    def committed(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in child_names(self.spark, self.path("_commits"))
                      if n.startswith("epoch="))

    def read(self, name: str, schema: str) -> DataFrame:
        """Rows of committed epochs (with an ``epoch`` column); empty with ``schema`` if none."""
        epochs = self.committed()
        if not epochs or not exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], f"{schema}, epoch LONG")
        df = self.spark.read.schema(f"{schema}, epoch LONG").parquet(self.path(name))
        return df.where(F.col("epoch").isin(epochs))


class VersionedTable:
    """A keyed table updated by merges, one immutable version per committed epoch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._made: list[int] = []

    def _versions(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in child_names(self.spark, f"{self.path}/_commits")
                      if n.startswith("v="))

    def before(self, epoch: int) -> DataFrame:
        """The last committed version older than ``epoch`` (empty if none)."""
        older = [v for v in self._versions() if v < epoch]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={older[-1]}")

    def at(self, epoch: int) -> DataFrame:
        """The version that ``epoch`` committed."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={epoch}")

    def current(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def commit(self, epoch: int, df: DataFrame) -> None:
        """Store ``df`` as the version of ``epoch``; of the versions made here, only the last two are kept."""
        df.write.mode("overwrite").parquet(f"{self.path}/v={epoch}")
        marker = self.spark.createDataFrame([(epoch,)], "committed LONG")
        marker.write.mode("overwrite").parquet(f"{self.path}/_commits/v={epoch}")
        self._made.append(epoch)
        while len(self._made) > 2:
            old = self._made.pop(0)
            for part in (f"_commits/v={old}", f"v={old}"):
                remove(self.spark, f"{self.path}/{part}")


class ParameterMismatch(RuntimeError):
    """A restart asked for other settings or hash rows than the run was started with."""


def _sorted_rows(df: DataFrame) -> list[tuple]:
    cols = sorted(df.columns)
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def guard_parameters(spark: SparkSession, folder: str, params: DataFrame) -> None:
    """Store ``params`` with a new run, or check that a resumed run uses the same rows.

    Parameter rows are settings times hash rows (at most 16 per setting), so they
    are compared on the driver.
    """
    path = f"{folder.rstrip('/')}/_parameters"
    if not exists(spark, path):
        params.write.mode("overwrite").parquet(path)
        return
    stored = spark.read.parquet(path)
    if sorted(stored.columns) != sorted(params.columns) or _sorted_rows(stored) != _sorted_rows(params):
        raise ParameterMismatch(f"the run at {folder} was started with other settings or hash rows")
