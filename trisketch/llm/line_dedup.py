"""Drop lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by (hash, document, position), so one streaming
pass sees the first document of every line before its later ones. Only positions travel: the
result of the search is one compressed bitmap of kept lines per document, and each text is
rewritten from its own bitmap.

A frequent line may fill many partitions. The sort key includes the document, so its rows are
split like any others; what a partition can't know about the line it begins with is settled by
a table of at most two rows a partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trisketch.llm.texts import id_key, put_back, read_documents, set_apart, text_key
from trisketch.session import materialize

SPACE = b" \t\n\x0b\x0c\r"
DROPPED, UNSETTLED, FIRST = 0, 1, 2
HASHES = "doc long, body long, line int, h1 long, h2 long"


def _line_hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, digests = [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                for n, line in enumerate((text or b"").split(b"\n")):
                    key = line.strip(SPACE).lower()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                        rows.append(row)
                        lines.append(n)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(rows, pa.int64())), batch["body"].take(pa.array(rows, pa.int64())),
                 pa.array(lines, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                ["doc", "body", "line", "h1", "h2"])
    return run


def _later_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition; report lines held by an earlier document of the same hash.

    Rows of the hash that the partition begins with and that belong to its first document there
    are UNSETTLED: an earlier partition may hold an earlier document. FIRST rows name the first
    document seen for the partition's first and last hash.
    """
    last, holder, leading = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, h1, h2 = (batch[c].to_numpy() for c in ("doc", "h1", "h2"))
        starts = np.concatenate(([last != (h1[0], h2[0])], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])))
        if last is None:
            yield _states(batch.slice(0, 1), np.array([FIRST]))
            starts[0] = False
            holder = doc[0]
        run = np.cumsum(starts)
        first = np.concatenate(([holder], doc[starts]))[run]
        state = np.where(doc != first, DROPPED, np.where((run == 0) & leading, UNSETTLED, -1))
        yield _states(batch.filter(pa.array(state >= 0)), state[state >= 0])
        last, holder, leading = (h1[-1], h2[-1]), first[-1], leading and not starts.any()
    if last is not None and not leading:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in ((holder, pa.int64()), (0, pa.int64()), (0, pa.int32()), (last[0], pa.int64()),
                                           (last[1], pa.int64()), (FIRST, pa.int32()))],
            ["doc", "body", "line", "h1", "h2", "state"])


def _states(batch: pa.RecordBatch, state: np.ndarray) -> pa.RecordBatch:
    return batch.append_column("state", pa.array(state, pa.int32()))


def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Bit n is set if line n stays; lines beyond the last byte all stay."""
    def pack(lines):
        kept = np.ones(max(lines) + 1 + 7 & ~7, bool)
        kept[lines] = False
        return zlib.compress(np.packbits(kept).tobytes())
    return dropped.map(pack)


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compressed bitmap of kept lines for each document that loses a line: (doc, body, keep).

    ``doc`` is the doc_id (a null one counts as the largest), ``body`` a hash of the text, which
    tells repeated doc_ids apart. A line's key is the line without ASCII white space at its ends,
    A-Z lower-cased; keys under ``min_chars`` characters are never dropped. The document with the
    smallest id keeps all its copies of a line, all others lose theirs.
    """
    hashes = docs.select(id_key().alias("doc"), text_key().alias("body"), "text").mapInArrow(_line_hashes(min_chars), HASHES)
    order = ["h1", "h2", "doc", "line", "body"]
    found = materialize(
        hashes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_holders, HASHES + ", state int"),
        "line_dedup")
    first = found.where(F.col("state") == FIRST).groupBy("h1", "h2").agg(F.min("doc").alias("holder"))
    settled = (found.where(F.col("state") == UNSETTLED)
               .join(F.broadcast(first), ["h1", "h2"])  # at most two rows for each partition
               .where("doc > holder"))
    dropped = found.where(F.col("state") == DROPPED).select("doc", "body", "line").union(settled.select("doc", "body", "line"))
    return (dropped.groupBy("doc", "body").agg(F.collect_set("line").alias("lines"))
            .select("doc", "body", F.pandas_udf(_keep_bitmap, "binary")("lines").alias("keep")))


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its kept lines; add the number of lines before and of those dropped."""
    for batch in batches:
        texts, total, dropped = [], [], []
        for text, keep in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["keep"].to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            total.append(len(lines))
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                lines = [line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits):]
                text = b"\n".join(lines)
            texts.append(text)
            dropped.append(total[-1] - len(lines))
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, "text", pa.array(texts, pa.binary()).cast(pa.string()))
        yield (batch.drop_columns(["keep"])
               .append_column("lines_before", pa.array(total, pa.int64()))
               .append_column("lines_dropped", pa.array(dropped, pa.int64())))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with later copies of lines gone, plus ``lines_before`` and ``lines_dropped``.

    Every row stays, even one that loses all its lines (its text becomes empty); a null text has
    one empty line and stays null. Other columns are carried unchanged, except that the two new ones
    replace any of the same name.
    """
    docs = docs.drop("lines_before", "lines_dropped")
    marks = keep_bitmaps(docs, min_chars)
    joined = (set_apart(docs, "doc_id", "text").withColumns({"doc": id_key(), "body": text_key()})
              .join(marks, ["doc", "body"], "left").select("doc_id", "text", "others", "keep"))
    counts = [StructField(name, LongType()) for name in ("lines_before", "lines_dropped")]
    rewritten = joined.mapInArrow(_rewrite, StructType([*joined.drop("keep").schema, *counts]))
    return put_back(rewritten, docs.columns, "lines_before", "lines_dropped")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them earlier documents hold, and a digest of the rest."""
    cleaned = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
