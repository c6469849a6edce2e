"""Place documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own, and the shards take
turns claiming the best slot that is still free. All get equally many slots (give or take one),
and adding or removing a shard moves few of the others' slots. A document's key is hashed to a
slot; the table is broadcast, so placing a row takes one lookup and no shuffle.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.texts import read_documents

SLOTS = 65537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot. ``slots`` is prime and not below the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at = [xxhash.xxh3_64_intdigest(name, seed=1) % slots for name in shards]
    step = [xxhash.xxh3_64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def place(rows: DataFrame, shards: list[str], keys: tuple[str, ...] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (a name from ``shards``), decided by the ``keys`` columns.

    Equal keys meet on one shard, rows with a null key too; columns of ``rows`` called slot or
    shard are replaced. The broadcast table has ``slots`` rows, whatever the size of ``rows``.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, slots))], "slot int, shard string")
    keyed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "slot").select(*[c for c in keyed.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """The shard of every document: doc_id, slot, shard."""
    return place(read_documents(spark, folder).select("doc_id"), [f"shard-{n:05d}" for n in range(shards)])
