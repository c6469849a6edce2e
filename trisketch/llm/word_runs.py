"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

A run has smallest period q if words q apart are the same all along it, it holds at least four
periods and six words, and no neighbouring word extends it. Periods are searched octave by octave
(P to 2P - 1), in overlapping tiles of the text that are solved on their own. Every P words of a
tile lies a boundary; the Z-function of the text from there says, for each shift of the octave, how
far the text repeats itself. Any run covers a boundary from which its shift repeats for 2P words, so
those shifts alone are followed, backwards to the last boundary and on to the first mismatch. What a
tile finds may go on in the next one: fragments are shuffled by document and period and stitched
where they overlap. Texts are shuffled only if they hold a fragment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.llm.texts import mixed
from trisketch.session import materialize

TILE = 1 << 16
LEAST_WORDS, LEAST_PERIODS = 6, 4
FRAGMENTS = "array<struct<period: long, first: long, past: long>>"
RUNS = "array<struct<start: long, period: long, length: long>>"


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word, equal for equal words of the batch, and the n + 1 offsets of the texts in them."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    codes, blank = coded.indices.to_numpy(), coded.dictionary.index("").as_py()
    ends = split.offsets.to_numpy()
    before = np.concatenate(([0], np.cumsum(codes != blank)))
    return codes[codes != blank].astype(np.int64), before[ends - ends[0]]


def _smallest_factors(limit: int) -> np.ndarray:
    factors = np.arange(limit)
    for n in range(2, int(limit ** 0.5) + 1):
        if factors[n] == n:
            part = factors[n * n::n]
            part[part == np.arange(n * n, limit, n)] = n
    return factors


def _tile_fragments(piece: np.ndarray, octave: int, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods from ``octave`` to twice that found from a tile's boundaries: (period, first, past).

    Words ``first`` to ``past`` - 1 equal those a period later. ``piece`` is the tile with one octave
    before it and five behind, so a fragment that goes on may end up to an octave beyond the tile.
    """
    names = mixed(piece.view(np.uint64))
    for size in (1 << n for n in range(octave.bit_length())):
        names = mixed(names[:-size] * np.uint64(0x9E3779B97F4A7C15) + names[size:])
    # names[i] now stands for the 2 * octave words from i on.
    rows = names[octave:len(names) // octave * octave].reshape(-1, octave)[:(len(piece) - 6 * octave) // octave + 1]
    boundary, shift = np.nonzero(rows[1:] == rows[:-1, :1])
    at, period = (boundary + 1) * octave, shift + octave
    # A shift is no smallest period if a part of it, one prime factor less, repeats as well.
    left, smallest = period.copy(), np.ones(len(period), bool)
    while (left > 1).any():
        prime = np.where(left > 1, factors[left], 1)
        smallest &= (prime == 1) | (names[at] != names[at + period // prime])
        left //= prime
    order = np.lexsort((at[smallest], period[smallest]))
    at, period = at[smallest][order], period[smallest][order]
    follows = (np.diff(at) == octave) & (np.diff(period) == 0)
    opens, closes = np.concatenate(([True], ~follows))[:len(at)], np.concatenate((~follows, [True]))[:len(at)]
    period, steps = period[opens], np.arange(octave)

    def reach(places: np.ndarray) -> np.ndarray:
        wrong = piece[places] != piece[places + period[:, None]]
        return np.where(wrong.any(axis=1), wrong.argmax(axis=1), octave)
    first, past = at[opens], at[closes] + 2 * octave
    back, on = reach(first[:, None] - 1 - steps), reach(past[:, None] + steps)
    first, past = first - back, past + on
    whole = past - first + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    kept = whole | (back == octave) | (on == octave)
    return period[kept], first[kept], past[kept]


def text_fragments(codes: np.ndarray, ends: np.ndarray, tile: int = TILE) -> np.ndarray:
    """Fragments of all texts of a batch as rows (text, period, first, past), by text."""
    found, octave = [np.empty((0, 4), np.int64)], 1
    sizes, starts = np.diff(ends), ends[:-1]
    while (long := np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_PERIODS * octave))).size:
        # Long enough texts in a row, each closed by a number of its own that no other word equals.
        new = np.concatenate(([0], np.cumsum(sizes[long] + 1)))
        words = np.empty(new[-1] + 6 * octave, np.int64)
        words[octave:octave + new[-1]] = codes[np.minimum(np.arange(new[-1]) + np.repeat(starts[long] - new[:-1], sizes[long] + 1), len(codes) - 1)]
        words[octave + new[1:] - 1] = -1 - np.arange(len(long))
        words[:octave] = -1 - len(long) - np.arange(octave)
        words[octave + new[-1]:] = -1 - len(long) - octave - np.arange(5 * octave)
        factors, span = _smallest_factors(2 * octave), max(tile // octave, 8) * octave
        for low in range(0, new[-1], span):
            period, first, past = _tile_fragments(words[low:low + span + 6 * octave], octave, factors)
            if len(period):
                first, past = first + low - octave, past + low - octave
                text = np.searchsorted(new, first, "right") - 1
                found.append(np.stack((long[text], period, first - new[text], past - new[text]), axis=1))
        octave *= 2
    rows = np.concatenate(found)
    return rows[np.argsort(rows[:, 0], kind="stable")]


def _find(fragmented: bool, tile: int):
    """Texts with fragments as they are, or the others with one space between words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_fragments(*word_codes(batch["text"]), tile)
            counts = np.bincount(rows[:, 0], minlength=batch.num_rows)
            chosen = np.flatnonzero((counts > 0) == fragmented)
            picked = batch.take(pa.array(chosen))
            text = picked["text"]
            if not fragmented:
                text = pa.array([b" ".join((t or b"").split()) for t in text.cast(pa.binary()).to_pylist()], pa.binary()).cast(pa.string())
            spans = pa.StructArray.from_arrays([pa.array(c) for c in rows[:, 1:].T], ["period", "first", "past"])
            ends = np.concatenate(([0], np.cumsum(counts[chosen]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([picked["doc_id"], text, pa.ListArray.from_arrays(pa.array(ends), spans[:ends[-1]])],
                                             ["doc_id", "text", "fragments"])
    return run


def stitch_runs(fragments: DataFrame) -> DataFrame:
    """Whole runs (row, start, length, period) from fragments (row, period, first, past) of any number of tiles."""
    earlier = Window.partitionBy("row", "period").orderBy("first", "past")
    reached = F.max("past").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    pieces = fragments.withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    runs = (pieces.withColumn("run", F.sum("opens").over(earlier)).groupBy("row", "period", "run")
            .agg(F.min("first").alias("start"), (F.max("past") - F.min("first") + F.col("period")).alias("length")))
    return runs.where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period"))).select("row", "start", "length", "period")


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of each run that come after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist(), strict=True):
            words, open_ = text.split(), 0
            kept = []
            for start, past in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
                kept += words[open_:max(open_, start)]
                open_ = max(open_, past)
            texts.append(b" ".join(kept + words[open_:]))
        yield batch.set_column(1, "text", pa.array(texts, pa.binary()).cast(pa.string()))


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """(doc_id, text, runs) for every row of ``docs``: its periodic runs by start, and its text with only one period of each.

    Words are separated by ASCII white space and compared as they are; the new text has one space
    between them. Null texts become empty. Rows are independent, so ids may repeat or be null, and
    other columns play no part.
    """
    texts, kinds = docs.select(F.col("doc_id").cast("long"), "text"), f"doc_id long, text string, fragments {FRAGMENTS}"
    plain = texts.mapInArrow(_find(False, tile), kinds).select("doc_id", "text", F.array().cast(RUNS).alias("runs"))
    marked = materialize(texts.mapInArrow(_find(True, tile), kinds).withColumn("row", F.monotonically_increasing_id()), "periodic_texts")
    runs = (stitch_runs(marked.select("row", F.inline("fragments"))).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))  # fewer than the text has words
    periodic = marked.join(runs, "row", "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return plain.union(periodic.mapInArrow(_collapse, f"doc_id long, text string, runs {RUNS}"))
