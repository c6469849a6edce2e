"""Fingerprint texts so that similar texts get similar fingerprints, and find those that are close.

Each run of five words is a term, weighted by how often the text has it. A term's hash votes on every
bit of the fingerprint, for 1 or for 0, with the term's weight; the majority decides (SimHash). Texts
that share a part s of their terms differ in about arccos(s) / pi of the bits.

To find all fingerprints within a radius, the bits are cut into two blocks more than the radius.
Wherever the differing bits lie, two blocks are free of them, so there is one table for each choice
of two blocks, keyed by their bits, and close fingerprints meet in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.texts import hashed_words, mixed

BITS = 128
TERM = 5
ROWS = 255
SLICE = 1 << 20  # bytes of text whose words are held at a time, or one longer text
CHUNK = 4096
PART = "high long, low long, near long, first long"


def term_hashes(words: np.ndarray, ends: np.ndarray, size: int = TERM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and their offsets; a shorter text is one term."""
    counts = np.diff(ends)
    terms = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    new = np.concatenate(([0], np.cumsum(terms)))
    at = np.arange(new[-1]) + np.repeat(ends[:-1] - new[:-1], terms)
    past = np.repeat(ends[1:], terms)
    hashes = np.zeros(len(at), np.uint64)
    for n in range(size):
        inside = at + n < past
        hashes = np.where(inside, mixed(hashes + words[np.minimum(at + n, len(words) - 1)] + np.uint64(n + 1)), hashes)
    return hashes, new


def majority_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text the BITS / 8 bytes of its fingerprint: bits that more than half of its terms have."""
    counts = np.diff(ends)
    parts = -(-counts // ROWS)
    first = np.concatenate(([0], np.cumsum(parts)))
    # Votes are summed in groups of at most ROWS terms, eight bits side by side in one integer.
    starts = np.repeat(ends[:-1] - first[:-1] * ROWS, parts) + np.arange(first[-1]) * ROWS
    votes = np.zeros((len(starts), BITS), np.uint8)
    for low in range(0, len(starts), 1024):
        some = starts[low:low + 1024]
        past = starts[low + 1024] if low + 1024 < len(starts) else ends[-1]
        wide = np.stack([mixed(hashes[some[0]:past] + np.uint64(n)) for n in range(BITS // 64)], axis=1)
        lanes = np.unpackbits(wide.view(np.uint8), axis=1).view(np.uint64)
        votes[low:low + 1024] = np.add.reduceat(lanes, some - some[0], axis=0).view(np.uint8)
    sums = np.zeros((len(counts), BITS), np.int64)
    if len(starts):
        sums[counts > 0] = np.add.reduceat(votes, first[:-1][counts > 0], axis=0, dtype=np.int64)
    return np.packbits(2 * sums > counts[:, None], axis=1)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column, as hexadecimal digits; the same for equal texts, zeros for texts without words."""
    def run(texts: pa.Array) -> pa.Array:
        before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(before)) + 1), len(texts)]
        return pa.array([row.tobytes().hex() for low, high in zip(cuts, cuts[1:], strict=False)
                         for row in majority_bits(*term_hashes(*hashed_words(texts.slice(low, high - low))))], pa.string())
    return F.arrow_udf(run, "string")(text)


def _halves(column: str | Column) -> list[Column]:
    column = F.col(column) if isinstance(column, str) else column
    return [F.conv(F.substring(column, start, 16), 16, -10).cast("long") for start in (1, 17)]


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 (as unrelated texts) to 1 (equal): the estimated share of common terms."""
    apart = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b), strict=True))
    return F.greatest(F.lit(0.0), F.when(apart == 0, F.lit(1.0)).otherwise(F.cos(apart * (np.pi / BITS))))


def _block_edges(radius: int) -> list[int]:
    return [BITS * n // (radius + 2) for n in range(radius + 3)]


def _block_masks(radius: int) -> np.ndarray:
    """(block, half): the bits of each block in both halves of a fingerprint."""
    edges = _block_edges(radius)
    whole = [(1 << (BITS - low)) - (1 << (BITS - high)) for low, high in zip(edges, edges[1:], strict=False)]
    return np.array([[mask >> 64, mask & (1 << 64) - 1] for mask in whole], np.uint64)


def _table_keys(radius: int):
    """Each fingerprint once for every table, keyed by the two blocks of the table."""
    masks = _block_masks(radius)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (batch[c].to_numpy().view(np.uint64) for c in ("high", "low"))
            for table, (a, b) in enumerate(combinations(range(radius + 2), 2)):
                mask = masks[a] | masks[b]
                key = mixed(mixed((high & mask[0]) + np.uint64(table)) + (low & mask[1])).view(np.int64)
                yield (batch.append_column("table", pa.array(np.full(len(key), table, np.int32)))
                       .append_column("key", pa.array(key)))
    return run


def _close_pairs(radius: int):
    """Stream rows sorted by bucket; for each fingerprint the rows of close ones in its bucket, and the smallest id among them.

    A pair that meets in several tables counts in the first of them. Buckets hold at most two chunks.
    """
    masks, tables = _block_masks(radius), list(combinations(range(radius + 2), 2))
    must = np.array([[n in pair for n in range(radius + 2)] for pair in tables])
    free = np.array([[n > pair[1] for n in range(radius + 2)] for pair in tables])

    def solve(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        high, low, rows, first, key, table, pair, side = (
            batch[c].to_numpy() for c in ("high", "low", "rows", "first_id", "key", "table", "pair", "side"))
        high, low = high.view(np.uint64), low.view(np.uint64)
        near, least = np.zeros(len(key), np.int64), np.full(len(key), np.iinfo(np.int64).max)
        at, step = np.arange(len(key)), 0
        while len(at):
            step += 1
            at = at[at < len(key) - step]
            other = at + step
            same = (key[at] == key[other]) & (table[at] == table[other]) & (pair[at] == pair[other])
            at, other = at[same], other[same]
            apart = np.stack((high[at] ^ high[other], low[at] ^ low[other]), axis=1)
            close = (np.bitwise_count(apart).sum(axis=1) <= radius) & ((side[at] != side[other]) | (side[at] == 2))
            a, b, apart = at[close], other[close], apart[close]
            equal = ((apart[:, None, :] & masks) == 0).all(axis=2)
            counts = ((equal == must[table[a]]) | free[table[a]]).all(axis=1)
            a, b = a[counts], b[counts]
            for x, y in ((a, b), (b, a)):
                np.add.at(near, x, rows[y])
                np.minimum.at(least, x, first[y])
        found = np.flatnonzero(near)
        yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (high.view(np.int64), low.view(np.int64), near, least)],
                                         ["high", "low", "near", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_batches([held, batch]) if held else batch
            buckets = np.stack([held[c].to_numpy() for c in ("key", "table", "pair")])
            cut = np.flatnonzero((buckets[:, 1:] != buckets[:, :-1]).any(axis=0))
            if len(cut):
                yield from solve(held.slice(0, cut[-1] + 1))
                held = held.slice(cut[-1] + 1)
        if held:
            yield from solve(held)
    return run


def close_fingerprints(prints: DataFrame, radius: int = 3, chunk: int = CHUNK) -> DataFrame:
    """For each distinct ``fingerprint`` of (doc_id, fingerprint): copies, near and first_id.

    ``copies`` is how many rows have it, ``near`` how many rows have another one that differs in at
    most ``radius`` bits, and ``first_id`` the smallest doc_id of all of these. Nothing is left out:
    a bucket of a table with more than ``chunk`` fingerprints is cut into chunks, and every two of
    them are compared in a task of their own.
    """
    high, low = _halves("fingerprint")
    kinds = (prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
             .withColumns({"high": high, "low": low}))
    last = F.lit((1 << 63) - 1)
    keyed = kinds.select("high", "low", F.col("copies").alias("rows"), F.coalesce("first_id", last).alias("first_id")).mapInArrow(
        _table_keys(radius), "high long, low long, rows long, first_id long, table int, key long")
    sizes = keyed.groupBy("table", "key").agg(F.ceil(F.count("*") / chunk).alias("chunks"), F.count("*").alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("high", "low"), F.col("chunks"))
    dealt = (keyed.join(sizes, ["table", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)")))
             .withColumn("pair", F.expr("least(own, other) * chunks + greatest(own, other)"))
             .withColumn("side", F.expr("case when own = other then 2 when own < other then 0 else 1 end"))
             .drop("own", "other", "chunks", "size"))
    parts = (dealt.repartition("table", "key", "pair").sortWithinPartitions("table", "key", "pair")
             .mapInArrow(_close_pairs(radius), PART))
    found = parts.groupBy("high", "low").agg(F.sum("near").alias("near"), F.min("first").alias("first"))
    return kinds.join(found, ["high", "low"], "left").select(
        "fingerprint", "copies", F.coalesce("near", F.lit(0)).alias("near"), F.nullif(F.least("first_id", "first"), last).alias("first_id"))
