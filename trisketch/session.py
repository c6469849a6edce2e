"""Session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trisketch.streaming.storage import remove

# Folders of the tables stored since the innermost store_result began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)

# Settings the operators are designed for: adaptive execution re-plans joins and
# splits skewed partitions at run time, and timestamps are read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (running histograms grow with the distinct items) lives off-heap in
    # RocksDB with changelog checkpoints, so a large state neither fills the heap nor is
    # copied whole at every commit.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "trisketch", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; all job state and written tables go below it.

    A local session without the setting gets a fresh temporary folder (there is only
    one machine); on a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/trisketch/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    Cuts the lineage like a reliable checkpoint but computes the rows only once and
    stores them columnar, so later steps that read them several times scan stored
    files, and adaptive execution sees their real size.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def store_result(build: Callable[[], DataFrame], label: str = "result") -> DataFrame:
    """Store what ``build`` returns, and remove the tables that :func:`materialize` stored on the way to it.

    For results that are much smaller than what they are made from. No other DataFrame that
    ``build`` made can be read afterwards.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        df = build()
    finally:
        _made.reset(outer)
    result = materialize(df, label)
    for path in made:
        remove(df.sparkSession, path)
    return result


def pin_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hold a small derived table (validated settings, run lists) as a local relation.

    Collects at most ``max_rows`` + 1 rows; within the limit the rows are re-created as
    a local relation that every later use reads without recomputation and that Spark
    knows to be small. A larger table is written once instead.
    """
    rows = df.limit(max_rows + 1).collect() if max_rows <= 2_000_000 else None
    if rows is None or len(rows) > max_rows:
        return materialize(df, "pinned")
    return df.sparkSession.createDataFrame(rows, df.schema)
