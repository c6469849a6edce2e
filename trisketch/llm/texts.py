"""Reading documents, and words as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LAST_ID = (1 << 63) - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def id_key(column: str = "doc_id") -> Column:
    """An id that is never null: a missing id counts as the largest one."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def text_key() -> Column:
    """Tells rows that share a doc_id but not their text apart."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) in order, and the n + 1 offsets of the texts in them.

    A word is a run of characters other than ASCII white space; a null text has none. Each
    distinct word of the batch is hashed once.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    kinds = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in kinds), np.uint64, len(kinds))
    codes = coded.indices.to_numpy()
    real = np.fromiter(map(bool, kinds), bool, len(kinds))[codes]
    ends = split.offsets.to_numpy()
    before = np.concatenate(([0], np.cumsum(real)))
    return hashes[codes[real]], before[ends - ends[0]]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The value that ``mixed`` scrambled to ``x``."""
    back = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(32))) * back
    x = (x ^ (x >> np.uint64(32))) * back
    return x ^ (x >> np.uint64(32))


def set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with only the columns ``used``; all others travel in one column, so that their names can't clash with new ones."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others, F.lit(0).alias("_end")).alias("others"))


def put_back(docs: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The columns that :func:`set_apart` was given, in their order, and then those that were ``added``."""
    apart = docs.schema["others"].dataType.names
    return docs.select(*[F.col(f"others.`{c}`").alias(c) if c in apart else F.col(f"`{c}`") for c in columns], *added)
