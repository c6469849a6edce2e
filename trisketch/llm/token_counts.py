"""Count tokens of whole texts, however long.

A huge text is encoded in chunks that overlap. Neighbouring chunks are spliced at a byte where both
have a token boundary and where white space follows a visible character, or a letter follows a
punctuation mark: the vocabulary's split pattern always ends a word there, so what comes before and
after can't change each other's tokens. If an overlap holds no such place, both chunks grow until it
does or the text ends, so a piece is never much longer than a chunk and the longest stretch without one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from trisketch.llm.texts import read_documents

# How byte-level BPE vocabularies of this family split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Punctuation that never joins the letter after it (an apostrophe does).
MARKS = frozenset(".,;:!?)/-_=&。、」")


class TokenCounter:
    """Counts tokens of a rank file's vocabulary; the end-of-text string inside a text is one token."""

    def __init__(self, ranks_file: str, chunk: int = 1 << 18, overlap: int = 1 << 10):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.lengths = np.zeros(len(ranks) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.lengths[len(ranks)] = len(END_OF_TEXT)
        self.chunk, self.overlap = chunk, overlap

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(self.encoding.encode(text, allowed_special="all"))
        return self._spliced(text.encode())

    def _token_ends(self, raw: bytes, start: int, stop: int) -> tuple[np.ndarray, int]:
        """Where the tokens of a chunk end in the text, and where the chunk ends (never inside a character)."""
        while stop < len(raw) and raw[stop] & 0xC0 == 0x80:
            stop += 1
        ids = self.encoding.encode(raw[start:stop].decode(), allowed_special="all")
        return start + np.cumsum(self.lengths[ids]), min(stop, len(raw))

    def _spliced(self, raw: bytes) -> int:
        total, spliced, width = 0, 0, self.overlap
        start, (left, stop) = 0, self._token_ends(raw, 0, self.chunk + width)
        while stop < len(raw):
            cut = max(start + self.chunk, spliced)
            while raw[cut] & 0xC0 == 0x80:
                cut += 1
            right, right_stop = self._token_ends(raw, cut, cut + self.chunk + width)
            common = np.intersect1d(left[left < stop], right)
            at = next((p for p in common if p > spliced and _word_ends(raw, p)), None)
            if at is None:
                width *= 2
                left, stop = self._token_ends(raw, start, cut + width)
                continue
            total += int(((left > spliced) & (left <= at)).sum())
            start, spliced, left, stop, width = cut, at, right, right_stop, self.overlap
        return total + int((left > spliced).sum())


def _word_ends(raw: bytes, at: int) -> bool:
    """Whether ASCII white space follows a visible character here, or a letter one of MARKS."""
    before = raw[max(0, at - 4):at].decode(errors="ignore")[-1:]
    if raw[at] in b" \n\t\r":
        return not before.isspace()
    return before in MARKS and raw[at:at + 4].decode(errors="ignore")[:1].isalpha()


@lru_cache(maxsize=2)
def token_counter(ranks_file: str) -> TokenCounter:
    """One counter a worker."""
    return TokenCounter(ranks_file)


def count_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs``; a null text is empty.

    ``ranks_file`` names a vocabulary on every worker; without it byte_bpe_50k.tiktoken in the
    folder that TOKENIZER_DIR names. No begin, end or padding tokens are added.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            counts = [tokens.count(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_documents(spark, folder))
    return counted.withColumn("over_limit", counted.n_tokens > limit)
