"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs of words over the whole training text. Tasks add up sorted arrays of
hashes rather than rows, each array holding one range of hashes, so a frequent word or pair takes
one entry for each task that saw it. The sums are written to the shared folder as sorted arrays;
workers map them into memory and find the counts of a batch of texts by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.language_id import held_out
from trisketch.llm.shared_arrays import opened, store
from trisketch.llm.texts import hashed_words, mixed, read_documents, unmixed
from trisketch.session import new_run_folder

END = np.uint64(0)
HELD = 1 << 22
MOST_WORDS = (1 << 32) - 1
SUMS = "shard int, keys binary, sums binary"


@dataclass(frozen=True)
class Words:
    """The vocabulary: ``starts`` has the number of the first word of each range of hashes, and at the end that of all words."""

    folder: str
    starts: tuple[int, ...]
    tokens: int


@dataclass(frozen=True)
class PairModel:
    """What the stored arrays don't say.

    ``pair_off`` and ``word_off`` are what to take off a count of 0, 1, 2, and 3 or more, of a pair and
    of the different words before a word. ``pairs`` counts different pairs, ``spared`` is what
    ``word_off`` takes off in all, and contexts are stored in ranges of ``span`` words.
    """

    words: Words
    span: int
    pair_off: tuple[float, ...]
    word_off: tuple[float, ...]
    pairs: int
    spared: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and the texts' n + 1 offsets in them."""
    hashes, ends = hashed_words(texts)
    return np.insert(hashes, ends[1:], END), ends + np.arange(len(ends))


def _summed(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and for each the sum of its rows of ``sums``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(sums[order], first, axis=0) if len(keys) else sums


def _rows(shards: np.ndarray, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """One row for each shard; ``keys`` are in the order of their shards."""
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)])) if len(shards) else np.zeros(1, np.int64)
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(shards[a]) for a, _ in parts], pa.int32()), pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
         pa.array([sums[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary())], ["shard", "keys", "sums"])


def _counted(keys_of: Callable[[pa.Array], np.ndarray], bits: int):
    """Count what ``keys_of`` finds in each batch of texts, holding up to HELD keys at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def count() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return _rows((keys >> np.uint64(64 - bits)).astype(np.int64), keys, counts)
        for batch in batches:
            held.append(keys_of(batch["text"]))
            if sum(map(len, held)) >= HELD:
                yield count()
        if held:
            yield count()
    return run


def _joined(table: pa.Table, key: type, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), key)
    return _summed(keys, np.frombuffer(b"".join(table["sums"].to_pylist()), np.uint32).astype(np.int64).reshape(-1, width))


def _store_words(folder: str):
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys, counts = _joined(table, np.uint64)
        store(folder, f"words-{shard}", keys)
        store(folder, f"counts-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())]})
    return run


def count_words(texts: DataFrame, folder: str, bits: int) -> Words:
    """Count all words of ``texts`` (text) in 2 ** ``bits`` ranges of hashes."""
    counted = texts.select("text").mapInArrow(_counted(lambda column: mixed(_tokens(column)[0]), bits), SUMS)
    found = counted.groupBy("shard").applyInArrow(_store_words(folder), "shard int, words long, tokens long").collect()
    sizes = {row["shard"]: row["words"] for row in found}  # a row for each range
    return Words(folder, tuple(np.cumsum([0, *(sizes.get(n, 0) for n in range(1 << bits))]).tolist()), sum(row["tokens"] for row in found))


class _Ranges:
    """Arrays of all ranges of hashes, opened when first needed."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.bits = folder, shards.bit_length() - 1
        self.open = lru_cache(maxsize=None)(lambda name, shard, kind: opened(folder, f"{name}-{shard}", kind))

    def find(self, keys: str, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each range: its number, the positions in sorted ``wanted`` that are present, and where in the range."""
        cuts = np.searchsorted(wanted >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for shard in np.flatnonzero(np.diff(cuts)):
            known = self.open(keys, int(shard), np.uint64)
            if len(known):
                part = wanted[cuts[shard]:cuts[shard + 1]]
                at = np.minimum(np.searchsorted(known, part), len(known) - 1)
                there = np.flatnonzero(known[at] == part)
                yield int(shard), there + cuts[shard], at[there]


@lru_cache(maxsize=4)
def _ranges(folder: str, shards: int) -> _Ranges:
    return _Ranges(folder, shards)


def _numbered(words: Words, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' numbers (-1 if unknown) and counts, and for each token its place among them."""
    kinds, place = np.unique(mixed(tokens), return_inverse=True)
    numbers, counts = np.full(len(kinds), -1), np.zeros(len(kinds), np.int64)
    ranges = _ranges(words.folder, len(words.starts) - 1)
    for shard, there, at in ranges.find("words", kinds):
        numbers[there] = words.starts[shard] + at
        counts[there] = ranges.open("counts", shard, np.int64)[at]
    return numbers, counts, place


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64))


def _before(numbers: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """The word before each token; ``first`` where a text starts."""
    before = np.concatenate(([first], numbers[:-1]))
    before[starts] = first
    return before


def _pair_keys(words: Words):
    def run(column: pa.Array) -> np.ndarray:
        tokens, ends = _tokens(column)
        numbers, _, place = _numbered(words, tokens)
        return _pairs(_before(numbers[place], ends[:-1], words.starts[-1]), numbers[place])
    return run


def _store_pairs(words: Words, span: int):
    """Store a range of pairs; pass on what they say about the words in them, by ranges of ``span`` words."""
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys, counts = _joined(table, np.uint64)
        counts = counts[:, 0]
        store(words.folder, f"pairs-{shard}", keys)
        # As wide as the largest count needs; readers tell the width from the file's size.
        store(words.folder, f"pair_counts-{shard}", counts.astype(np.min_scalar_type(counts.max(initial=0))))
        both = unmixed(keys)
        before, word = (both >> np.uint64(32)).astype(np.uint32), both.astype(np.uint32)
        follows = np.stack([counts == 1, counts == 2, counts > 2, np.zeros(len(counts), bool)], axis=1)
        about, sums = _summed(np.concatenate((before, word)), np.concatenate((follows, np.tile([0, 0, 0, 1], (len(word), 1)))).astype(np.int64))
        often = np.array([[(counts == n).sum() for n in (1, 2, 3, 4)]])
        return pa.Table.from_batches([_rows(about // span, about, sums), _rows(np.array([-1]), np.zeros(1, np.uint32), often)])
    return run


def _store_contexts(words: Words, span: int):
    """Store for each word how many words follow it once, twice and more often, and how many come before it."""
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        about, sums = _joined(table, np.uint32, 4)
        often = sums[0]
        if shard >= 0:
            whole = np.zeros((min(span, words.starts[-1] + 1 - shard * span), 4), np.uint32)
            whole[about - shard * span] = sums
            store(words.folder, f"contexts-{shard}", whole)
            often = np.array([(sums[:, 3] == n).sum() for n in (1, 2, 3, 4)])
        return pa.table({"pairs": [shard < 0], "often": pa.array([often.tolist()], pa.list_(pa.int64())), "kinds": [0 if shard < 0 else int(sums[:, 3].sum())]})
    return run


def _discounts(often: np.ndarray) -> tuple[float, ...]:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4; a half where there are too few to tell."""
    n1, n2, n3, n4 = map(float, often)
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3] if y and n3 else [0.5] * 3
    return (0.0, *(float(min(max(d, 0.05), n - 0.05)) for n, d in enumerate(found, 1)))


def train(texts: DataFrame, ranges: int | None = None) -> PairModel:
    """Learn from every row of ``texts`` (text); null texts are empty ones. ``ranges`` is a power of two, by default twice the input's partitions or more.

    Raises ValueError from MOST_WORDS different words on, where pairs would begin to share keys.
    """
    spark = texts.sparkSession
    bits = ((ranges or max(16, 2 * texts.rdd.getNumPartitions())) - 1).bit_length()
    folder = new_run_folder(spark, "pair_model")
    words = count_words(texts, folder, bits)
    if words.starts[-1] >= MOST_WORDS:
        raise ValueError(f"{words.starts[-1]} different words: a pair's key has room for {MOST_WORDS}")
    span = words.starts[-1] // (1 << bits) + 1
    counted = texts.select("text").mapInArrow(_counted(_pair_keys(words), bits), SUMS)
    about = counted.groupBy("shard").applyInArrow(_store_pairs(words, span), SUMS)
    found = about.groupBy("shard").applyInArrow(_store_contexts(words, span), "pairs boolean, often array<long>, kinds long").collect()
    of_pairs, of_words = (np.sum([row["often"] for row in found if row["pairs"] == pairs] or [[0] * 4], axis=0) for pairs in (True, False))
    off = _discounts(of_words)
    spared = off[1] * of_words[0] + off[2] * of_words[1] + off[3] * (words.starts[-1] - of_words[0] - of_words[1])
    return PairModel(words, span, _discounts(of_pairs), off, sum(row["kinds"] for row in found), float(spared))


def _contexts(model: PairModel, numbers: np.ndarray) -> np.ndarray:
    """Stored contexts of words by number; zeros for unknown ones."""
    rows = np.zeros((len(numbers), 4), np.int64)
    ranges = _ranges(model.words.folder, len(model.words.starts) - 1)
    shards = np.where(numbers < 0, -1, numbers // model.span)
    for shard in np.unique(shards[shards >= 0]).tolist():
        stored = ranges.open("contexts", shard, np.uint32).reshape(-1, 4)
        mine = np.flatnonzero((shards == shard) & (numbers - shard * model.span < len(stored)))
        rows[mine] = stored[numbers[mine] - shard * model.span]
    return rows


def score_texts(model: PairModel, texts: pa.Array) -> list[np.ndarray]:
    """For each text: its tokens, how many of them are known, and log10 probabilities by single words and by pairs."""
    words, start = model.words, model.words.starts[-1]
    tokens, ends = _tokens(texts)
    numbers, counts, place = _numbered(words, tokens)
    # The start of a text is one more context. The end is the word with the smallest hash, and there is one for each text.
    numbers, counts = np.append(numbers, start), np.append(counts, counts[0])
    contexts = _contexts(model, numbers)
    before = _before(place, ends[:-1], len(numbers) - 1)

    pair_off, word_off = np.array(model.pair_off), np.array(model.word_off)
    after = contexts[:, 3]
    alone = (after - word_off[np.minimum(after, 3)] + (model.spared or 1) / (start + 1)) / max(1, model.pairs)
    left_over = contexts[:, :3] @ pair_off[1:]

    seen = np.zeros(len(tokens), np.int64)
    known = np.flatnonzero((numbers[before] >= 0) & (numbers[place] >= 0))
    wanted, same = np.unique(_pairs(numbers[before[known]], numbers[place[known]]), return_inverse=True)
    found, ranges = np.zeros(len(wanted), np.int64), _ranges(words.folder, len(words.starts) - 1)
    for shard, there, at in ranges.find("pairs", wanted):
        stored = ranges.open("pair_counts", shard, np.uint8)
        found[there] = stored.view(f"u{len(stored) // len(ranges.open('pairs', shard, np.uint64))}")[at]
    seen[known] = found[same]
    total = counts[before]
    after_word = (seen - pair_off[np.minimum(seen, 3)] + left_over[before] * alone[place]) / np.maximum(1, total)
    chance = np.where(total > 0, after_word, alone[place])
    base = (counts + 0.1) / (words.tokens + 0.1 * (start + 1))
    add = lambda values: np.add.reduceat(values, ends[:-1])
    return [np.diff(ends), add((counts[place] > 0).astype(np.int64)), add(np.log10(base[place])), add(np.log10(chance))]


def score(docs: DataFrame, model: PairModel) -> DataFrame:
    """``docs`` without ``text``, with n_tokens, n_known, base_score and score (columns of that name are replaced).

    Tokens are the text's words, A-Z lower-cased, and one end; a null text has only the end. Scores are
    log10 probabilities of the whole text: base_score by counts of single words with 0.1 added to each.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                columns = score_texts(model, batch["text"])
                batch = batch.drop_columns(["text"])
                for name, column in zip(("n_tokens", "n_known", "base_score", "score"), columns, strict=True):
                    batch = batch.append_column(name, pa.array(column))
                yield batch
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, fields + "n_tokens long, n_known long, base_score double, score double")


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those not held out (one in ten is)."""
    docs = read_documents(spark, folder).select("doc_id", "text", held_out(10).alias("held_out"))
    model = train(docs.where("not held_out"))
    return score(docs, model).withColumn("train_tokens", F.lit(model.words.tokens).cast("long"))
