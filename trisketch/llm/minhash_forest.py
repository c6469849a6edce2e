"""Find near-duplicate documents with a forest of sorted MinHash signatures.

Each tree sorts all documents by a signature of its own. Documents that agree on a long prefix
stand next to each other, so the neighbours of a row are its best candidates; in a crowded region
they agree on more hashes than in a sparse one, and no depth has to be chosen. Copies are merged
beforehand. Each document is linked with the best of its closest neighbours, if their full sets of
word runs confirm it.

Neighbours can miss links, so an exact join finds those between the groups that are left. Two linked
sets share at least one of their first runs, in any order that holds for all sets; the order here
puts common runs last. Among the documents that share such a run, all are first compared with the
most central one, which joins the many variants of one text without pairing them with each other.
Then all pairs still in different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trisketch.llm.components import connected_components
from trisketch.llm.texts import hashed_words, mixed, read_documents, text_key
from trisketch.session import materialize, store_result

WORDS = 5
TREES, DEPTH = 12, 8
NEIGHBOURS = 8
PARITIES = 1024
WIDE = 8192
BLOCK = 2048
SKETCHED = "n_shingles long, s1 long, s2 long, signature binary, leading binary, parity binary"
CANDIDATES = pa.schema([(c, pa.int64()) for c in ("a", "b", "alike", "total", "times")]
                       + [("tree", pa.int32()), ("prefix", pa.binary()), ("node", pa.int64()), ("sketch", pa.binary())])


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words; a shorter text is one run, an empty one has none."""
    hashes, ends = hashed_words(texts)
    runs = hashes[:max(0, len(hashes) - words + 1)].copy()
    for n in range(1, words):
        runs = mixed(runs) + hashes[n:n + len(runs)]
    runs = mixed(runs)
    sets = []
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        if end - start >= words:
            sets.append(np.unique(runs[start:end - words + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())] if end > start else [], np.uint64))
    return sets


def common_shingles(docs: DataFrame, words: int, sample: int = 1 << 13, most: int = 1 << 17) -> np.ndarray:
    """The commonest shingles of about ``sample`` documents, rarest first. They only decide an order, so a sample will do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                sets = shingle_sets(batch["text"].slice(start, 256), words)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["shingle"])

    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, docs.count() // sample))) == 0).select("text")
    found = (drawn.mapInArrow(run, "shingle long").groupBy("shingle").count().where("count > 2")
             .orderBy(F.desc("count"), "shingle").limit(most).select("shingle").toArrow())
    return found["shingle"].to_numpy()[::-1].copy().view(np.uint64)


def leading_shingles(shingles: np.ndarray, percent: int, common: np.ndarray, places: np.ndarray) -> np.ndarray:
    """So many of the first shingles that any set linked with this one has one of them among its own first.

    Those that are not ``common`` (sorted) come first, by value; the others follow by their ``places``.
    """
    many = len(shingles) - -(-percent * len(shingles) // 100) + 1
    at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
    known = common[at] == shingles if len(common) else np.zeros(len(shingles), bool)
    rare = shingles[~known][:many]
    return np.concatenate((rare, shingles[known][np.argsort(places[at[known]])][:many - len(rare)])) if len(rare) < many else rare


def _sketches(words: int, percent: int, ordered: np.ndarray):
    """Size, 128-bit hash and MinHash signature of each document's set, its leading shingles, and which of PARITIES classes hold an odd number of them."""
    places = np.argsort(ordered)
    common = ordered[places]
    scale = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64))[:, None] | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, signatures, leading, parity = [], [], [], [], []
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                least = np.full(TREES * DEPTH, (1 << 64) - 1, np.uint64)
                for part in np.split(shingles, range(4096, len(shingles), 4096)) if len(shingles) else []:
                    least = np.minimum(least, (scale * part).min(axis=1))
                signatures.append((least >> np.uint64(32)).astype(">u4").tobytes())
                leading.append(leading_shingles(shingles, percent, common, places).tobytes())
                parity.append(np.packbits(np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1).tobytes())
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            batch = batch.drop_columns(["text"])
            for name, column in (("n_shingles", pa.array(sizes, pa.int64())), ("s1", pa.array(halves[:, 0].copy())),
                                 ("s2", pa.array(halves[:, 1].copy())), ("signature", pa.array(signatures, pa.binary())),
                                 ("leading", pa.array(leading, pa.binary())), ("parity", pa.array(parity, pa.binary()))):
                batch = batch.append_column(name, column)
            yield batch
    return run


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each tree: the tree's part of the signature, and one byte of each hash to estimate similarity by."""
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(batch.num_rows, TREES, DEPTH * 4)
        sketch = pa.array([row.tobytes() for row in whole.reshape(batch.num_rows, -1)[:, 3::4]], pa.binary())
        for tree in range(TREES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, tree, np.int32)), pa.array([row.tobytes() for row in whole[:, tree]], pa.binary()), batch["node"], sketch],
                ["tree", "prefix", "node", "sketch"])


def _closest(a: np.ndarray, b: np.ndarray, alike: np.ndarray) -> dict[str, np.ndarray]:
    """For each node of the pairs: its most similar partner, and the sum and number of its similarities."""
    node, other, both = np.concatenate((a, b)), np.concatenate((b, a)), np.concatenate((alike, alike))
    order = np.lexsort((other, both, node))
    node, other, both = node[order], other[order], both[order]
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    ends = np.append(starts[1:], len(node))
    totals = np.add.reduceat(both, starts) if len(starts) else both
    return {"a": node[starts], "b": other[ends - 1] if len(starts) else other, "alike": both[ends - 1] if len(starts) else both,
            "total": totals, "times": ends - starts if len(starts) else both}


def _neighbours(least_alike: int, edges: bool):
    """Stream sorted rows, compare each with the next NEIGHBOURS rows of its tree that start with the same hash, and yield its most similar partner.

    Rows whose signatures agree in fewer than ``least_alike`` places are not paired: that is several
    standard deviations below what linked documents show. With ``edges`` the first and last rows of
    the partition are passed on too, since their neighbours may be in another partition.
    """
    def pairs(tree, first, node, sketch, new: int) -> pa.RecordBatch | None:
        a, b, alike = [], [], []
        for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
            at = np.arange(max(0, new - step), len(node) - step)
            at = at[(tree[at] == tree[at + step]) & (first[at] == first[at + step])]
            same = (sketch[at] == sketch[at + step]).sum(axis=1)
            at, same = at[same >= least_alike], same[same >= least_alike]
            a.append(at)
            b.append(at + step)
            alike.append(same)
        if not a:
            return None
        a, b, alike = map(np.concatenate, (a, b, alike))
        return _candidates(**_closest(node[a], node[b], alike))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if edges and seen < NEIGHBOURS:
                yield _passed_on(batch.slice(0, NEIGHBOURS - seen))
            rows = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks().to_batches()[0]
            read = lambda name, kind, rows=rows: np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(rows.num_rows, -1)
            found = pairs(rows["tree"].to_numpy(), read("prefix", np.uint32)[:, 0], rows["node"].to_numpy(),
                          read("sketch", np.uint8), rows.num_rows - batch.num_rows)
            if found:
                yield found
            seen += batch.num_rows
            held = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
        if edges and seen > NEIGHBOURS:
            yield _passed_on(held.slice(max(0, held.num_rows - (seen - NEIGHBOURS))))
    return run


def _candidates(**columns) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in CANDIDATES], schema=CANDIDATES)


def _passed_on(rows: pa.RecordBatch) -> pa.RecordBatch:
    return _candidates(**{c: rows[c] for c in ("tree", "prefix", "node", "sketch")})


def _forest_pairs(members: DataFrame, least_alike: int) -> DataFrame:
    """Candidate rows from all trees over ``members`` (node, signature)."""
    order, schema = ["tree", "prefix", "node"], from_arrow_schema(CANDIDATES)
    forest = members.select("node", "signature").mapInArrow(_trees, "tree int, prefix binary, node long, sketch binary")
    found = materialize(forest.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(_neighbours(least_alike, True), schema), "neighbours")
    # At most 2 * NEIGHBOURS rows of each partition.
    seams = (found.where("node is not null").select("tree", "prefix", "node", "sketch").coalesce(1).sortWithinPartitions(*order)
             .mapInArrow(_neighbours(least_alike, False), schema))
    return found.where("a is not null").union(seams)


def _leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each leading shingle."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            lists = part["leading"].to_pylist()
            rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) // 8 for x in lists]))
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(lists), np.int64)), *[part[c].take(rows) for c in ("node", "size", "group", "central")]],
                                             ["shingle", "node", "size", "group", "central"])


def _may_link(size_a, size_b, parity_a, parity_b, percent: int) -> np.ndarray:
    """False where sets can't be linked: they differ in at least as many shingles as parities, and in their sizes."""
    differ = np.maximum(np.bitwise_count(parity_a ^ parity_b).sum(axis=1, dtype=np.int64), np.abs(size_a - size_b))
    return differ * (100 + percent) <= (size_a + size_b) * (100 - percent)


def _parities(column: pa.Array, classes: int = PARITIES) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), classes // 64)


def _wide_parities(words: int):
    """Size of each text's set, and which of WIDE classes hold an odd number of its shingles: tells long texts apart without sending them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = shingle_sets(part["text"], words)
                odd = [np.packbits(np.bincount((x % np.uint64(WIDE)).astype(np.int64), minlength=WIDE) & 1).tobytes() for x in sets]
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(list(map(len, sets)), pa.int64()), pa.array(odd, pa.binary())], ["node", "size", "parity"])
    return run


def _possible(percent: int, classes: int = PARITIES):
    """Keep the pairs that may be linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            may = _may_link(*(batch[f"size_{c}"].to_numpy() for c in "ab"), *(_parities(batch[f"parity_{c}"], classes) for c in "ab"), percent)
            yield batch.select(["a", "b"]).filter(pa.array(may, pa.bool_()))
    return run


def _pairs_apart(percent: int):
    """Stream rows sorted by shingle and blocks, and yield the pairs of different groups there that may be linked."""
    def pairs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle, low, high, block, node, size, group = (rows[c].to_numpy() for c in ("shingle", "low", "high", "block", "node", "size", "group"))
        parity = _parities(rows["parity"])
        changes = np.flatnonzero((np.diff(shingle) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        ends = np.repeat(np.append(changes, len(node)), np.diff(np.concatenate(([0], changes, [len(node)]))))
        at, step = np.arange(len(node)), 0
        while len(at):
            step += 1
            at = at[at + step < ends[at]]
            a = at[(group[at] != group[at + step]) & ((block[at] != block[at + step]) | (low[at] == high[at]))]
            a = a[_may_link(size[a], size[a + step], parity[a], parity[a + step], percent)]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[a], node[a + step])), pa.array(np.maximum(node[a], node[a + step]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks().to_batches()[0]
            same = np.logical_and.reduce([rows[c].to_numpy() == rows[c][-1].as_py() for c in ("shingle", "low", "high")])
            start = int(np.argmax(same))
            yield from pairs(rows.slice(0, start))
            held = rows.slice(start)
        if held:
            yield from pairs(held)
    return run


def _confirm(words: int, percent: int):
    """Keep pairs whose sets have an intersection of at least ``percent`` hundredths of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for c in "ab":
                nodes, rows = np.unique(batch[c].to_numpy(), return_index=True)
                new = [(node, row) for node, row in zip(nodes.tolist(), rows, strict=True) if node not in sets]
                texts = batch[f"text_{c}"].take(pa.array([row for _, row in new], pa.int64()))
                sets.update(zip([node for node, _ in new], shingle_sets(texts, words), strict=True))
            linked = []
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """(doc_id, body, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of ``words`` words, A-Z lower-cased; a shorter text is
    one run, and a text without words links with nothing. Documents are linked if their sets'
    intersection is at least ``percent`` hundredths of the union. component_id is the smallest doc_id
    reachable by links; kept marks that document. ``body`` is a hash of the text, which tells rows
    apart that share a doc_id. A row without a doc_id takes part but is never kept.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("body"), "text")
    sketched = materialize(keyed.mapInArrow(_sketches(words, percent, common_shingles(keyed, words)), "doc_id long, body long, " + SKETCHED), "sketches")
    sets = materialize(
        sketched.where("n_shingles > 0").groupBy("s1", "s2")
        .agg(F.min(F.struct("doc_id", "body")).alias("one"), F.min("doc_id").alias("least_id"), F.first(F.struct("signature", "leading", "parity", F.col("n_shingles").alias("size"))).alias("set"))
        .select("s1", "s2", "one", "least_id", "set.*")
        .withColumn("node", F.monotonically_increasing_id()), "distinct_sets")

    places = TREES * DEPTH
    expected = percent / 100 * places
    least_alike = int(expected - 4.5 * (expected * (1 - percent / 100)) ** 0.5)
    near = store_result(lambda: _forest_pairs(sets, least_alike)
                        .groupBy("a", "b").agg(F.max("alike").alias("alike"), F.sum("total").alias("total"), F.sum("times").alias("times")), "closest")

    where = sets.select("node", F.col("one.doc_id").alias("doc_id"), F.col("one.body").alias("body"))

    def confirmed(chosen: DataFrame, mostly_apart: bool = False) -> DataFrame:
        return store_result(lambda: compared(chosen, mostly_apart), "confirmed")

    def compared(chosen: DataFrame, mostly_apart: bool) -> DataFrame:
        needed = chosen.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(where, "node")
        texts = keyed.join(needed.withColumnRenamed("doc_id", "_id"), (F.col("_id").eqNullSafe(F.col("doc_id"))) & (keyed["body"] == needed["body"])).select("node", "text")
        texts = materialize(texts, "candidate_texts")
        if mostly_apart:  # few of these pairs are links, so the others go before whole texts are sent
            wide = materialize(texts.mapInArrow(_wide_parities(words), "node long, size long, parity binary"), "wide_parities")
            half = lambda c: wide.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("parity").alias(f"parity_{c}"))
            chosen = materialize(chosen.select("a", "b").join(half("a"), "a").join(half("b"), "b").select("a", "b", "size_a", "size_b", "parity_a", "parity_b")
                                 .mapInArrow(_possible(percent, WIDE), "a long, b long"), "possible_pairs")
        side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
        return (chosen.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
                .mapInArrow(_confirm(words, percent), "a long, b long"))

    # Variants of one text resemble it more than each other, so the text itself has the closest neighbours.
    central = materialize(near.groupBy("a").agg((F.sum("total") / F.sum("times")).alias("central")).withColumnRenamed("a", "node"), "central")
    best = (near.join(central.withColumnRenamed("node", "b"), "b").groupBy("a")
            .agg(F.max(F.struct("alike", "b"))["b"].alias("closest"), F.max(F.struct("central", "b"))["b"].alias("centre"))
            .select("a", F.explode(F.array("closest", "centre")).alias("b")))
    first = confirmed(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = store_result(lambda: connected_components(first), "groups")

    window = Window.partitionBy("shingle")
    leading = (sets.select("node", "size", "leading").join(groups, "node", "left").join(central, "node", "left")
               .select("node", "size", "leading", F.coalesce("component", "node").alias("group"), F.coalesce("central", F.lit(0.0)).alias("central"))
               .mapInArrow(_leading, "shingle long, node long, size long, group long, central double"))
    shared = materialize(leading.withColumns({"least": F.min("group").over(window), "most": F.max("group").over(window),
                                              "centre": F.max(F.struct("central", "node", "group", "size")).over(window)})
                         .where("least != most").select("shingle", "node", "group", "size", "centre"), "shared_shingles")
    sizes_fit = F.abs(F.col("size") - F.col("centre.size")) * (100 + percent) <= (F.col("size") + F.col("centre.size")) * (100 - percent)
    side = lambda c: sets.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("parity").alias(f"parity_{c}"))
    central_pairs = (shared.where("group != centre.group").where(sizes_fit).select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()
                     .join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "parity_a", "parity_b"))
    second = confirmed(materialize(central_pairs.mapInArrow(_possible(percent), "a long, b long"), "central_pairs"), mostly_apart=True)
    joined_before = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = store_result(lambda: connected_components(joined_before.union(second)), "groups")

    # A shingle that many documents share is dealt out as pairs of blocks of about BLOCK documents.
    rest = shared.select("shingle", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    apart = (rest.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .where("least != most").select("shingle", "blocks"))
    order = ["shingle", "low", "high"]
    blocks = (rest.join(apart, "shingle").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .join(sets.select("node", "size", "parity"), "node")
              .select("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "size", "group", "parity"))
    third = confirmed(materialize(blocks.repartition(*order).sortWithinPartitions(*order).mapInArrow(_pairs_apart(percent), "a long, b long").distinct(), "pairs_apart"), mostly_apart=True)
    joined = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(third))

    known = sets.select("s1", "s2", "least_id", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(smallest, "component").select("s1", "s2", "component_id", F.lit(True).alias("found"))
    return (sketched.drop("signature", "leading", "parity").join(known, ["s1", "s2"], "left")
            .withColumn("component_id", F.when(F.col("found"), F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "body", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set, its group at a similarity of 0.85, and whether it represents the group."""
    return near_duplicates(read_documents(spark, folder), percent=85).drop("body")
