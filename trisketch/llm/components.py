"""Connected components of a link table, found by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.texts import mixed
from trisketch.session import materialize

CHUNK = 1 << 18


def _first_reached(turn: int, chunk: int):
    """For chunks of links: each node, and of those it reaches within the chunk the one that comes first in the order of ``turn``."""
    def reached(links: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([batch[c].to_numpy() for batch in links]) for c in "ab")
        nodes = np.unique(np.concatenate((a, b)))
        ranks = mixed(nodes.view(np.uint64) + mixed(np.array([turn + 1], np.uint64))).view(np.int64)
        order = np.argsort(ranks)
        place = np.empty(len(nodes), np.int64)
        place[order] = np.arange(len(nodes))
        roots = local_roots(place[np.searchsorted(nodes, a)], place[np.searchsorted(nodes, b)], len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[order]), pa.array(ranks[order][roots]), pa.array(nodes[order][roots])], ["node", "rank", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= chunk:
                yield reached(held)
                held, rows = [], 0
        if rows:
            yield reached(held)
    return run


def connected_components(links: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); component is one of its nodes.

    In each round tasks follow the links of a chunk to their ends, and every node moves to the node
    that comes first, in a random order of the round, among those it reached in any chunk. Links
    between moved nodes remain. About a third of the nodes or more vanish each time, and all but one
    of a component whose links share a chunk, so the number of rounds grows at most with the
    logarithm of the largest component, chains included. Nothing is collected; each round's moves
    are stored, so a lost executor costs one round.
    """
    links = materialize(links.where("a != b").select("a", "b"), "links")
    moves = []
    while many := links.count():
        reached = links.coalesce(-(-many // chunk)).mapInArrow(_first_reached(len(moves), chunk), "node long, rank long, to long")
        move = materialize(reached.groupBy("node").agg(F.min(F.struct("rank", "to"))["to"].alias("to")), "moves")
        moves.append(move)
        ends = [move.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b")]
        links = materialize(links.join(ends[0], "a").join(ends[1], "b").where("to_a != to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop().select("node", F.col("to").alias("component"))
    while moves:
        later = found.select(F.col("node").alias("to"), "component")
        found = moves.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found


def local_roots(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes 0 to ``nodes`` - 1 of one batch of links: the smallest node each is connected to."""
    root = np.arange(nodes)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root != root[root]).any():
            root = root[root]
    return root
