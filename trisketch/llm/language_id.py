"""Tell the language of a text with a string kernel.

A text is represented by which runs of one to three bytes it contains (a blended spectrum of
presences, hashed to a fixed width), and two texts are alike as far as they share them. Landmark
texts approximate this kernel (Nystroem), and one ridge regression for each language against the
rest is solved on them. Since the kernel is linear in the presences, landmarks and weights fold into
one matrix, and texts are scored by multiplying batches with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from trisketch.llm.texts import read_documents

WIDTH = 1 << 14
PART = 4096
PARTS = 256
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def presences(texts: list[bytes]) -> np.ndarray:
    """A row for each text: the mean over its parts of PART bytes of the runs found there, scaled to length 1.

    Parts keep long texts, which hold almost every run somewhere, comparable with short ones.
    """
    rows = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(rows, texts, strict=True):
        starts = range(0, max(1, len(text) - 2), PART)
        for start in starts:
            found = np.zeros(WIDTH, np.float32)
            runs = np.frombuffer(text[start:start + PART + 2].lower(), np.uint8).astype(np.uint32)
            for size in (1, 2, 3):
                found[runs * np.uint32(2654435761) >> np.uint32(18)] = 1
                if size < 3:
                    runs = runs[:-1] * np.uint32(257) + np.frombuffer(text[start + size:start + PART + 2].lower(), np.uint8) + np.uint32(1)
            row += found / np.float32(max(1, found.sum()) ** 0.5 * len(starts))
    return rows


@dataclass
class LanguageModel:
    """Languages in order, and for each a column of weights over presences."""

    languages: list[str]
    weights: np.ndarray


def fit(examples: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression for each language against the rest, on landmarks drawn evenly from the examples."""
    kinds = sorted(set(languages))
    if not kinds:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    chosen = examples[np.unique(np.linspace(0, len(examples) - 1, min(landmarks, len(examples))).astype(int))].astype(np.float64)
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    real = values > 1e-9 * values.max()
    to_features = vectors[:, real] / np.sqrt(values[real])
    # Kernel values first: the features themselves never take the width of the presences.
    features = (examples @ chosen.T.astype(np.float32)) @ to_features
    wanted = np.array([[1.0 if kind == language else -1.0 for kind in kinds] for language in languages])
    # Each language weighs the same, however many examples it has.
    share = np.array([1 / languages.count(language) for language in languages])[:, None]
    solved = np.linalg.solve(features.T @ (share * features) + ridge * np.eye(features.shape[1]), features.T @ (share * wanted))
    return LanguageModel(kinds, (chosen.T @ (to_features @ solved)).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 200) -> LanguageModel:
    """Learn from at most ``per_language`` rows of each language in ``labelled`` (doc_id, text, lang), chosen by a hash of doc_id and text.

    Copies count once. Rows without a language or a letter are left out. Workers send presences of a fixed width, not texts.
    """
    known = (labelled.where("lang is not null and text is not null")
             .select("doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("draw")))
    # The first draws of a language are found among those of its parts, so no task ranks a whole language.
    part = Window.partitionBy("lang", F.pmod("draw", F.lit(PARTS))).orderBy("draw")
    chosen = known.select("lang", "draw").distinct()
    for window in (part, Window.partitionBy("lang").orderBy("draw")):
        chosen = chosen.withColumn("place", F.row_number().over(window)).where(F.col("place") <= per_language).select("lang", "draw")
    drawn = known.join(F.broadcast(chosen), ["lang", "draw"]).groupBy("lang", "draw").agg(F.first(F.struct("doc_id", "text")).alias("one")).select("one.*", "lang")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([LETTER.search(t) is not None for t in batch["text"].to_pylist()], pa.bool_()))
            rows = presences(batch["text"].cast(pa.binary()).to_pylist()).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "lang", "row"])

    sample = sorted(drawn.mapInArrow(pack, "doc_id long, lang string, row binary").collect(), key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["row"]))
    found = np.empty((len(sample), WIDTH), np.float32)
    for place, r in zip(found, sample, strict=True):
        place[:] = np.frombuffer(r["row"], np.float16)
    return fit(found, [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from 0 to 1 (columns of that name are replaced).

    A text that is null or has no letter, and any text if the model knows no language, is ``und``
    with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(model)  # WIDTH weights for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = [*model.value.languages, UNKNOWN], model.value.weights
        for batch in batches:
            best, scores = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            texts = batch["text"].to_pylist()
            worded = [n for n, text in enumerate(texts) if text and len(names) > 1 and LETTER.search(text)]
            for start in range(0, len(worded), 256):
                rows = worded[start:start + 256]
                value = presences([texts[n].encode() for n in rows]) @ weights
                best[rows] = value.argmax(axis=1)
                scores[rows] = np.clip((value.max(axis=1) + 1) / 2, 0, 1)
            yield (batch.append_column("lang_pred", pa.array([names[n] for n in best], pa.string()))
                   .append_column("score", pa.array(scores)))
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def held_out(parts: int):
    """Whether a row is kept from learning: one in ``parts``, by checksum of the doc_id (a null one is learned from)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from learning, the language of its text and how sure that is."""
    docs = read_documents(spark, folder).withColumn("held_out", held_out(5))
    model = train(docs.where("not held_out").select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
