"""Pack documents into training sequences of a fixed number of tokens.

Packing needs only how many pieces there are of each length, a table of at most ``capacity`` rows
however large the corpus. On it, pieces above a third of the capacity are matched first (no
sequence holds more than two of them), the longest with the longest that fits; shorter ones then
go, longest first, where they leave the least room. The result is a list of ranges: the n-th to
m-th piece of a length go to these sequences. Pieces find their range by length and rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.texts import read_documents
from trisketch.llm.word_ids import word_ids
from trisketch.session import materialize

CAPACITY = 4096
SEPARATOR = 1
BUCKETS = 1024
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first long, pieces long, per_sequence long, sequence long, offset long"


class _Room:
    """Open sequences by the room they have left; runs of (first sequence, how many) share an entry."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        self.sizes: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def put(self, size: int, first: int, many: int) -> None:
        if size and many:
            if size not in self.runs:
                insort(self.sizes, size)
                self.runs[size] = []
            self.runs[size].append((first, many))

    def least(self, need: int, wanted: int) -> tuple[int, int, int]:
        """The run with the least room that is still enough; new sequences if there is none."""
        at = bisect_left(self.sizes, need)
        if at == len(self.sizes):
            self.made += wanted
            return self.capacity, self.made - wanted, wanted
        size = self.sizes[at]
        first, many = self.runs[size].pop()
        if not self.runs[size]:
            del self.runs[size], self.sizes[at]
        return size, first, many


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges (length, first rank, pieces, pieces in each sequence, first sequence, offset there).

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    used = dict.fromkeys(left, 0)
    room, plan = _Room(capacity), []

    def place(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], pieces, each, sequence, offset))
        used[length] += pieces
        left[length] -= pieces

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        while large and left[longest]:
            at = bisect_left(large, capacity - longest + 1) - 1
            while at >= 0 and not left[large[at]]:
                del large[at]
                at -= 1
            partner = large[at] if at >= 0 else None
            if partner == longest and left[longest] == 1:
                partner = next((n for n in reversed(large[:at]) if left[n]), None)
            many = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            first, room.made = room.made, room.made + many
            place(longest, many, 1, first, 0)
            if partner is not None:
                place(partner, many, 1, first, longest)
            room.put(capacity - longest - (partner or 0), first, many)
        large = [n for n in large if left[n]]

    for length in [n for n in left if 3 * n <= capacity]:
        while left[length]:
            per = capacity // length
            size, first, many = room.least(length, -(-left[length] // per))
            each = size // length
            whole = min(many, left[length] // each)
            if whole:
                place(length, whole * each, each, first, capacity - size)
                room.put(size - each * length, first, whole)
            if rest := min(left[length], each) if whole < many else 0:
                place(length, rest, rest, first + whole, capacity - size)
                room.put(size - rest * length, first + whole, 1)
                whole += 1
            room.put(size, first + whole, many - whole)
    return plan


def _packed(ids: bytes) -> bytes:
    """32-bit ids in half the space if all of them fit."""
    values = np.frombuffer(ids, np.uint32)
    return values.astype(np.uint16).tobytes() if values.max(initial=0) < 1 << 16 else ids


def _unpacked(ids: bytes, length: int) -> bytes:
    return ids if len(ids) == 4 * length else np.frombuffer(ids, np.uint16).astype(np.uint32).tobytes()


def token_pieces(docs: DataFrame, vocabulary_file: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32 (and ids, packed as integers of 16 bits, or 32 if some need them).

    A document is its ids and then one separator; null texts are empty. ``vocabulary_file`` is
    word_bpe_49k.json in the folder that TOKENIZER_DIR names, if not given.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = SEPARATOR.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.encode(text.as_py() or "") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece), *([_packed(piece)] if keep_ids else [])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * (5 + keep_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=False)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES + ", ids binary" * keep_ids)
    return materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "token_pieces")


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(row, sequence_id, offset) for stored ``pieces`` with a unique ``row`` and a ``length`` up to ``capacity``.

    Ranks within a length are counted in hashed buckets, so a length that many pieces share is
    spread over many tasks. The broadcast plan has a few ranges for each possible length.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = pieces.sparkSession.createDataFrame(plan_packing(counts, capacity), PLAN)
    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(BUCKETS)).alias("bucket"))
    sums = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.select("length", "bucket", (F.sum("n").over(before) - F.col("n")).alias("base"))
    rank = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1
    ranked = dealt.withColumn("place", rank).join(sums, ["length", "bucket"]).select(
        "row", "length", (F.col("base") + F.col("place")).alias("rank"))
    within = (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("pieces"))
    return ranked.join(F.broadcast(plan), within).select(
        "row", F.expr("sequence + (rank - first) div per_sequence").alias("sequence_id"),
        (F.col("offset") + (F.col("rank") - F.col("first")) % F.col("per_sequence") * ranked["length"]).alias("offset"))


def packed_sequences(docs: DataFrame, vocabulary_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences: sequence_id, doc_ids and lengths of the pieces in order, and input_ids, their ids in a row."""
    pieces = token_pieces(docs, vocabulary_file, capacity, keep_ids=True)
    placed = pieces.select("row", "doc_id", "length", "ids").join(assign_sequences(pieces, capacity), "row")
    parts = F.sort_array(F.collect_list(F.struct("offset", "row", "doc_id", "length", "ids")))  # at most `capacity` tokens
    sequences = placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"),
        F.col("parts.ids").alias("ids"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = [b"".join(map(_unpacked, ids, lengths)) for ids, lengths in zip(batch["ids"].to_pylist(), batch["lengths"].to_pylist(), strict=True)]
            ends = [0]
            for ids in joined:
                ends.append(ends[-1] + len(ids) // 4)
            values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(joined))])
            yield batch.drop_columns(["ids"]).append_column("input_ids", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
    return sequences.mapInArrow(unpack, "sequence_id long, doc_ids array<long>, lengths array<long>, input_ids array<int>")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of each document with its place: sequence_id and offset."""
    pieces = token_pieces(read_documents(spark, folder))
    return pieces.join(assign_sequences(pieces), "row").drop("row")
