"""Mine hard negatives: for each anchor and positive, the most similar vectors of another label that aren't too similar.

Anchors and all vectors are dealt into blocks, and the scores of two blocks are one matrix product. A
pair of blocks keeps what can still matter: an anchor's best positives there, and in a second pass,
when its best positives of all are known, its best negatives under each of them. These pairs are
shuffled by anchor and sorted by (anchor, descending score, id) within partitions. One pass over a
partition then opens a window at each positive and gives it the negatives that follow in its range,
holding no more than the open windows of one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.session import materialize

BLOCK = 2048
ANCHORS = 1024
EXACT = 1 << 50
PAIRS = "anchor_id long, score long, id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """(id, label, vector) with components floor(scale * x); rows that lack a label or a finite component are left out."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where("id is not null and label is not null").where(F.coalesce(finite, F.lit(False)))
            .select(F.col("id").cast("long"), F.col("label").cast("long"),
                    F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")).alias("vector")))


def _blocks(vectors: DataFrame, name: str, blocks: int, *more: str) -> DataFrame:
    """Deal rows into ``blocks`` blocks by a hash of the id; one row each, sorted by id, with columns packed into arrays."""
    fields = F.sort_array(F.collect_list(F.struct("id", "label", "vector", *more)))  # BLOCK rows or so
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(name)).agg(fields.alias("rows"))
            .select(name, *[F.col(f"rows.{c}").alias(f"{name}_{c}") for c in ("id", "label", "vector", *more)]))


def _block_pairs(vectors: DataFrame, anchors: DataFrame, n: int, n_anchors: int, *more: str) -> DataFrame:
    """Every block of vectors beside every block of anchors, one row each.

    Both sides are shuffled: Spark judges them by the stored vectors, not by their copies for each
    other block, and would otherwise collect all copies of the anchors to broadcast them.
    """
    down, across = -(-n // BLOCK), -(-n_anchors // ANCHORS)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    tasks = min(down * across, max(4 * cores, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    left = _blocks(vectors, "block", down).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    right = _blocks(anchors, "part", across, *more).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    return left.repartition(tasks, "block", "part").join(right.repartition(tasks, "block", "part").hint("merge"), ["block", "part"])


def _matrix(rows: pa.ListScalar, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = rows.values
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _ranked_scores(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """(anchor, vector): score * vectors + place from the end, so that larger means a higher score, then a smaller id."""
    width = max(vectors.shape[1], anchors.shape[1])
    vectors, anchors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, anchors))
    most = int(np.abs(vectors).max(initial=0)) * int(np.abs(anchors).max(initial=0)) * width
    if most * len(vectors) < EXACT:
        scores = (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    else:
        scores = anchors.astype(object) @ vectors.T.astype(object)
    return scores * len(vectors) + np.arange(len(vectors))[::-1]


def _highest(ranked: np.ndarray, allowed: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, ranked score) of the ``many`` highest allowed entries in each row."""
    none = min(-EXACT << 8, int(ranked.min(initial=0)) - 1)
    held = np.where(allowed, ranked, none)
    if held.shape[1] > many:
        held = np.partition(held, -many, axis=1)[:, -many:]
    anchor, place = np.nonzero(held != none)
    return anchor, held[anchor, place]


def _pairs(ids: np.ndarray, anchor_ids: np.ndarray, anchor: np.ndarray, ranked: np.ndarray) -> pa.RecordBatch:
    place = (len(ids) - 1 - ranked % len(ids)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(anchor_ids[anchor]), pa.array((ranked // len(ids)).astype(np.int64)), pa.array(ids[place])],
                                      ["anchor_id", "score", "id"])


def _each_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for n in range(batch.num_rows):
            row = {name: batch[name][n] for name in batch.schema.names if name not in ("block", "part")}
            ids, labels, anchor_ids, anchor_labels = (row[c].values.to_numpy() for c in ("block_id", "block_label", "part_id", "part_label"))
            same = anchor_labels[:, None] == labels
            yield row, ids, anchor_ids, same, _ranked_scores(_matrix(row["block_vector"]), _matrix(row["part_vector"]))


def _best_positives(many: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, anchor_ids, same, ranked in _each_pair(batches):
            yield _pairs(ids, anchor_ids, *_highest(ranked, same & (anchor_ids[:, None] != ids), many))
    return run


def _best_negatives(many: int, low: int, high: int):
    """For each positive of an anchor, the first negatives from ``low`` to ``high`` percent of its score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, anchor_ids, same, ranked in _each_pair(batches):
            positives = _matrix(row["part_positives"])
            counts = np.diff(row["part_positives"].values.offsets.to_numpy())
            found = set()
            for n in range(positives.shape[1]):
                score = positives[:, n].astype(ranked.dtype)
                least, most = -(-low * score // 100) * len(ids), (high * score // 100 + 1) * len(ids)
                inside = ~same & (ranked >= least[:, None]) & (ranked < most[:, None]) & (counts > n)[:, None]
                found.update(zip(*(c.tolist() for c in _highest(ranked, inside, many)), strict=True))
            anchor, kept = zip(*found, strict=True) if found else ((), ())
            yield _pairs(ids, anchor_ids, np.array(anchor, np.int64), np.array(kept, ranked.dtype))
    return run


def _open_windows(many: int, low: int, high: int):
    """Stream pairs sorted by (anchor, descending score, positives first, id)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for at, score, negative, found in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "negative", "id")), strict=True):
                if at != anchor:
                    anchor, windows = at, []
                if not negative:
                    windows.append([found, score, 0])
                    continue
                for window in windows:
                    positive, best, given = window
                    if given < many and low * best <= 100 * score <= high * best:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, found, best, score))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*out, strict=True) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             [f.split()[0] for f in MINED.split(", ")])
    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: float = 256.0) -> DataFrame:
    """Negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has id, label and vector (other columns play no part), ``is_anchor`` is a condition on
    id and label. A score is the inner product of components floor(scale * x), an integer, with missing
    components of shorter vectors counted as 0. An anchor's positives are the ``positives`` other rows
    of its label with the highest scores; each gets the ``negatives`` highest rows of other labels that
    score from ``low`` to ``high`` percent of it. Ties go to the smaller id. Rows with a null label or
    id, or a vector that is null or holds a null or non-finite component, take no part.
    """
    spark = vectors.sparkSession
    rows = materialize(scaled_vectors(vectors.select("id", "label", "vector"), scale), "scaled_vectors")
    anchors = rows.where(is_anchor)
    n, n_anchors = rows.count(), anchors.count()
    if not n_anchors:
        return spark.createDataFrame([], MINED)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    known = materialize(_block_pairs(rows, anchors, n, n_anchors).mapInArrow(_best_positives(positives), PAIRS)
                        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    scores = known.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    found = _block_pairs(rows, anchors.join(scores, "id"), n, n_anchors, "positives").mapInArrow(_best_negatives(negatives, low, high), PAIRS)
    pairs = known.withColumn("negative", F.lit(False)).union(found.withColumn("negative", F.lit(True)))
    return (pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
            .mapInArrow(_open_windows(negatives, low, high), MINED))
