"""Link near-duplicate embeddings by an epsilon grid order join.

On unit vectors a cosine of at least c means a distance of at most sqrt(2 - 2c). Vectors are
projected on their leading principal axes, cut into a grid of that width and sorted by cell; the
sorted sequence is stored in blocks. Starting from the whole sequence against itself, pairs of
intervals are split and dropped as soon as their bounding boxes are too far apart. Pairs of blocks
that remain are compared exactly. Equal vectors are stored once with their number, and a pair of
blocks reports link counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.llm.components import connected_components, local_roots
from trisketch.session import materialize

AXES = 8
BLOCK = 4096
LEAF = 512
FANOUT = 8
SAMPLE = 20_000


def _valid(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    vectors = np.stack(batch["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, axes: int = AXES) -> dict[int, np.ndarray]:
    """For each vector length: the leading axes of at most SAMPLE vectors. They only decide how well the join prunes."""
    rows = vectors.select("vector").limit(SAMPLE).toArrow().to_batches()
    by_length: dict[int, list] = {}
    for batch in rows:
        for vector in batch["vector"].to_pylist():
            by_length.setdefault(len(vector), []).append(vector)
    found = {}
    for length, sample in by_length.items():
        unit = np.array(sample, np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        found[length] = np.linalg.svd(np.cov(unit, rowvar=False, bias=True).reshape(length, length))[0][:, :axes]
    return found


def _projected(unit: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading axes, with zeros where there are none; never farther apart than the vectors."""
    out = np.zeros((len(unit), AXES))
    if (basis := axes.get(unit.shape[1])) is not None:
        out[:, :basis.shape[1]] = unit @ basis
    return out


def _same_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["n"].to_numpy()
        for part in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(lengths)) + 1):
            if len(part):
                yield batch.slice(part[0], len(part))


def _cells(axes: dict[int, np.ndarray], width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _same_length(batches):
            cells = np.floor(_projected(_unit(batch), axes) / width).astype(np.int32)
            yield batch.append_column("cell", pa.array(list(cells), pa.list_(pa.int32())))
    return run


def _blocks(axes: dict[int, np.ndarray]):
    """Pack a sorted partition into blocks of up to BLOCK vectors of one length."""
    def packed(parts: list[pa.RecordBatch]) -> dict:
        unit = np.concatenate([_unit(part) for part in parts])
        box = _projected(unit, axes)
        joined = [np.concatenate([part[c].to_numpy() for part in parts]) for c in ("node", "copies")]
        return {"n": unit.shape[1], "nodes": joined[0].tobytes(), "copies": joined[1].tobytes(), "unit": unit.tobytes(),
                "low": box.min(axis=0).tolist(), "high": box.max(axis=0).tolist(), "first": int(joined[0][0])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("n", pa.int32()), ("nodes", pa.binary()), ("copies", pa.binary()), ("unit", pa.binary()),
                            ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("first", pa.int64())])
        parts, held = [], 0
        for batch in _same_length(batches):
            while batch.num_rows:
                if parts and (held == BLOCK or parts[0]["n"][0] != batch["n"][0]):
                    yield pa.RecordBatch.from_pylist([packed(parts)], schema)
                    parts, held = [], 0
                parts.append(batch.slice(0, BLOCK - held))
                held += parts[-1].num_rows
                batch = batch.slice(parts[-1].num_rows)
        if parts:
            yield pa.RecordBatch.from_pylist([packed(parts)], schema)
    return run


def _near(width: float) -> Column:
    """Whether two bounding boxes (low_a, high_a, low_b, high_b) are at most ``width`` apart."""
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= width * width


def interval_pairs(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs (a, b) of blocks whose boxes are at most ``width`` apart, a <= b, found from the whole sequence down.

    ``blocks`` has (block, low, high), numbered in sequence. Each level joins an interval's parts
    by the interval's number, so pairs that are far apart are never formed.
    """
    levels = [blocks]
    while levels[-1].count() > 1:
        corner = lambda side, best: F.array(*[best(F.col(side)[i]) for i in range(AXES)]).alias(side)
        levels.append(materialize(levels[-1].groupBy(F.expr(f"block div {FANOUT}").alias("block"))
                                  .agg(corner("low", F.min), corner("high", F.max)), "intervals"))
    pairs = levels.pop().select(F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels):
        parts = {c: level.select(F.expr(f"block div {FANOUT}").alias(c), F.col("block").alias(f"part_{c}"),
                                 F.col("low").alias(f"low_{c}"), F.col("high").alias(f"high_{c}")) for c in "ab"}
        pairs = (pairs.join(parts["a"], "a").join(parts["b"], "b").where("part_a <= part_b").where(_near(width))
                 .select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    return pairs


def _links_between(a: np.ndarray, b: np.ndarray, box_a: np.ndarray, box_b: np.ndarray, least: float, width: float,
                   at_a: int = 0, at_b: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with a cosine of at least ``least``: intervals are halved until they are small or far apart."""
    gap = np.maximum(np.maximum(box_a.min(0) - box_b.max(0), box_b.min(0) - box_a.max(0)), 0)
    if gap @ gap > width * width:
        return
    if max(len(a), len(b)) <= LEAF:
        i, j = np.nonzero(a @ b.T >= least)
        yield i + at_a, j + at_b
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from _links_between(a[:half], b, box_a[:half], box_b, least, width, at_a, at_b)
        yield from _links_between(a[half:], b, box_a[half:], box_b, least, width, at_a + half, at_b)
    else:
        half = len(b) // 2
        yield from _links_between(a, b[:half], box_a, box_b[:half], least, width, at_a, at_b)
        yield from _links_between(a, b[half:], box_a, box_b[half:], least, width, at_a, at_b + half)


def _compare(axes: dict[int, np.ndarray], least: float, width: float):
    """For each pair of blocks: (node, links, root), where root spans the nodes linked in this pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, kind, row=row: np.frombuffer(batch[name][row].as_py(), kind)
                length = batch["n_a"][row].as_py()
                if length != batch["n_b"][row].as_py():
                    continue
                same = batch["a"][row] == batch["b"][row]
                nodes, copies, units = ([get(f"{name}_{c}", kind) for c in "ab"] for name, kind in
                                        (("nodes", np.int64), ("copies", np.int64), ("unit", np.float64)))
                units = [u.reshape(-1, length) for u in units]
                boxes = [_projected(u, axes) for u in units]
                shift = 0 if same else len(nodes[0])
                every, many = (x[0] if same else np.concatenate(x) for x in (nodes, copies))
                links, roots = np.zeros(len(every), np.int64), np.arange(len(every))
                for i, j in _links_between(*units, *boxes, least, width):
                    j = j + shift
                    if same:
                        i, j = i[i < j], j[i < j]
                    np.add.at(links, i, many[j])
                    np.add.at(links, j, many[i])
                    found = local_roots(np.concatenate((i, np.arange(len(every)))), np.concatenate((j, roots)), len(every))
                    roots = found
                linked = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(every[linked]), pa.array(links[linked]), pa.array(every[roots[linked]])],
                                                 ["node", "links", "root"])
    return run


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Rows with a cosine of at least ``least`` are linked; n_links counts the other rows a row is
    linked with, copies included, and component_id is the smallest vec_id reachable by links.
    Null or zero vectors, and those with a null or non-finite component, link with nothing; neither
    do vectors of different lengths. A row without a vec_id takes part but is never kept.
    """
    width = float(np.sqrt(2 - 2 * least)) + 1e-6
    keyed = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    keyed = keyed.withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(1), "vector"), "valid": _valid("vector")})
    distinct = materialize(
        keyed.where("valid").groupBy("k1", "k2").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumns({"node": F.monotonically_increasing_id(), "n": F.size("vector")}), "vectors")
    axes = principal_axes(distinct)
    columns = distinct.select("node", "copies", "n", "vector")
    placed = columns.mapInArrow(_cells(axes, width), "node long, copies long, n int, vector array<double>, cell array<int>")
    order = ["n", *[F.col("cell")[i] for i in range(AXES)], "node"]
    blocks = materialize(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cell").mapInArrow(
            _blocks(axes), "n int, nodes binary, copies binary, unit binary, low array<double>, high array<double>, first long")
        .withColumn("at", F.monotonically_increasing_id()), "vector_blocks")
    # One row for each BLOCK vectors is numbered in sequence.
    numbered = materialize(blocks.select("at", "low", "high", (F.row_number().over(Window.orderBy("at")) - 1).cast("long").alias("block")), "block_boxes")
    pairs = interval_pairs(numbered.select("block", "low", "high"), width)
    stored = blocks.drop("low", "high", "first").join(numbered.select("at", "block"), "at").drop("at")
    side = lambda c: stored.select(F.col("block").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("n", "nodes", "copies", "unit")])
    found = materialize(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _compare(axes, least, width), "node long, links long, root long"), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (distinct.select("k1", "k2", "copies", "least_id", "node").join(links, "node", "left").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(smallest, "component").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("valid"))
    return keyed.select("vec_id", "k1", "k2", "valid").join(known, ["k1", "k2", "valid"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("vec_id") == F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")), F.lit(False)).alias("kept"))


def vector_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every stored embedding, whatever its label."""
    return link_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
