"""Connected components by repeated contraction, for nodes of any type that Spark can order.

In each round every node moves to the neighbour (or itself) that comes first in a random order
drawn for the round, and on to where that one moved, twice over. Links between moved nodes remain.
The nodes that are left are first among their neighbours, so at most about a third of a chain and
fewer of anything denser; the number of rounds grows with the logarithm of the largest component.
Nothing is collected, and each round's moves are stored, so a lost executor costs one round.
Rounds know a node by a number, which is sorted, hashed and sent faster than what it stands for;
nodes that are numbers already stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trisketch.functions.joins import hot_keys, salted_lookup_join
from trisketch.session import materialize


def _moves(links: DataFrame, turn: int) -> DataFrame:
    """(node, to) for every node of ``links``, following three steps of the round's order."""
    ends = links.select(F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")])))
    draw = F.xxhash64("other", F.lit(turn))
    first = ends.groupBy("node").agg(F.min(draw).alias("draw"), F.min_by("other", draw).alias("other"))
    to = F.when(F.col("draw") < F.xxhash64("node", F.lit(turn)), F.col("other")).otherwise(F.col("node"))
    moves = materialize(first.select("node", to.alias("to")), "moves")
    step = moves.select(F.col("node").alias("to"), F.col("to").alias("next"))
    for _ in range(2):
        moves = moves.join(step, "to").select("node", F.col("next").alias("to"))
    return materialize(moves, "moves")


def _numbered(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``links`` between numbers, and the stored (key, node, number) of every node; key is a hash to sort by first."""
    ends = links.select(F.inline(F.array(*[F.struct(F.col(x).alias("node")) for x in "ab"])))
    nodes = materialize(ends.distinct().select(F.xxhash64("node").alias("key"), "node", F.monotonically_increasing_id().alias("number")), "nodes")
    for x in "ab":
        found = nodes.select("key", F.col("node").alias(x), F.col("number").alias(f"number_{x}"))
        links = links.withColumn("key", F.xxhash64(x)).join(found, ["key", x]).drop("key", x)
    return links.select(F.col("number_a").alias("a"), F.col("number_b").alias("b")), nodes


def _roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the stored ``links`` between numbers; root is one node of its component."""
    rounds = []
    while not links.isEmpty():
        moves = _moves(links, len(rounds))
        rounds.append(moves)
        for end in ("a", "b"):
            links = links.join(moves.select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")), end).drop(end)
        links = materialize(links.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop().select("node", F.col("to").alias("root"))
    while rounds:
        later = found.select(F.col("node").alias("to"), "root")
        found = rounds.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return found


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node of its component."""
    links = links.where("a != b").select("a", "b")
    if links.schema["a"].dataType == links.schema["b"].dataType == LongType():
        found = _roots(materialize(links, "links"))
    else:
        links, nodes = _numbered(links)
        found = _roots(materialize(links, "links")).withColumnRenamed("node", "number").join(nodes, "number").select("node", "root")
    found = materialize(found, "components")
    roots = found.groupBy("root").agg(F.count("*").alias("nodes"), F.min("node").alias("component"))
    hot = hot_keys(roots, ["root"], "nodes", total=found.count())
    return salted_lookup_join(found, roots.drop("nodes"), ["root"], hot, spread=["node"]).select("node", "component")
