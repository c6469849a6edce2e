"""Operators across documents, against brute force on small rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trisketch.llm.components import connected_components
from trisketch.llm.line_dedup import drop_repeated_lines
from trisketch.llm.minhash_forest import near_duplicates
from trisketch.llm.sharding import fill_table, place
from trisketch.llm.source_mix import mix_sources, sized_documents, source_mix_report
from trisketch.llm.vector_dedup import link_vectors


def test_later_copies_of_lines_go(documents):
    rng = random.Random(1)
    lines = [f"A line that repeats {n}" for n in range(6)] + ["short", "", "  a LINE that repeats 1\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(40)]
    found = drop_repeated_lines(documents(*texts, None, (None, "short\nA line that repeats 0", None, None), (3, texts[3], None, None))).collect()
    key = lambda line: line.strip(" \t\r").lower()
    first = {}
    for n, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(key(line), n)
    for row in found:
        if row.doc_id is not None and row.doc_id < 40:
            whole = texts[row.doc_id].split("\n")
            assert row.text == "\n".join(line for line in whole if len(key(line)) < 10 or first[key(line)] == row.doc_id)
            assert (row.lines_before, row.row) == (len(whole), 7)
    assert {(r.doc_id, r.text) for r in found} >= {(40, None), (None, "short")} and len(found) == 43
    assert drop_repeated_lines(documents()).count() == 0


def variants(rng, text, n):
    """``n`` copies with one word changed."""
    for _ in range(n):
        words = text.split()
        words[rng.randrange(len(words))] = f"new{rng.random()}"
        yield " ".join(words)


def test_near_copies_are_grouped(documents):
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    base = [fresh(120) for _ in range(12)]
    texts = [*base, *(v for text in base[:6] for v in variants(rng, text, 5)), base[0], base[0].upper(), None, "", "", "two words", "two  WORDS"]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = min(group[a], group[b])
    found = near_duplicates(documents(*texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group
    assert [(r.n_shingles, r.kept) for r in found] == [(len(s), n == g) for n, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert near_duplicates(documents()).count() == 0
    assert near_duplicates(documents((None, "a b", None, None), (5, "a b", None, None))).where("kept").count() == 1


def test_variants_of_one_text_that_differ_from_each_other_are_one_group(documents):
    rng = random.Random(9)
    base = [[f"w{rng.randint(0, 10**6)}" for _ in range(304)] for _ in range(2)]

    def variant(words):
        changed = list(words)
        for place in rng.sample(range(5, 295, 6), 4):
            changed[place] = f"new{rng.random()}"
        return " ".join(changed)
    # The second text is missing, so its variants stay apart.
    texts = [variant(base[0]) for _ in range(3000)] + [" ".join(base[0])] + [variant(base[1]) for _ in range(300)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in [3000, *range(len(texts))]:
        for b in range(len(texts)):
            if group[a] != group[b] and 100 * (both := len(sets[a] & sets[b])) >= 85 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates(documents(*texts), percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group and len(set(group)) > 200


@pytest.mark.parametrize("chunk", [4, 1000])
def test_components_of_chains_and_stars(spark, documents, chunk):
    chain = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    links = spark.createDataFrame(chain, "a long, b long")
    found = connected_components(links, chunk).groupBy("component").agg(F.min("node"), F.count("*")).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 61), (100, 60)]


def test_vectors_are_linked_by_cosine(spark, documents):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 12))
    vectors = np.concatenate((base, base[:20] + rng.normal(scale=0.08, size=(20, 12)), base[:5] * 3, base[:2]))
    odd = [None, [], [0.0] * 12, [float("nan"), *[1.0] * 11], [None, *[1.0] * 11], [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0]]
    rows = [(n, v) for n, v in enumerate([*vectors.tolist(), *odd])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding array<double>")).orderBy("vec_id").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in group:
        group = np.array([group[row].min() for row in linked])
    assert [r.n_links for r in found] == [*(linked.sum(axis=1) - 1), 0, 0, 0, 0, 0, 0, 1, 1]
    n = len(vectors)
    assert [r.component_id for r in found] == [*group, *range(n, n + 7), n + 6]
    assert link_vectors(spark.createDataFrame([], "vec_id BIGINT, embedding array<float>")).count() == 0


def test_mix_meets_its_targets(documents):
    rng = random.Random(6)
    rows = [(n, "w " * rng.randint(0, 90), None, rng.choice(["a", "b", "c", "d", None])) for n in range(150)]
    sized = sized_documents(documents(*rows))
    plan, targets = mix_sources(sized, block_words=64)
    taken = Counter()
    for r in plan.collect():
        taken[r.source] += r.words
    goals = {r.source: r.target for r in targets.collect()}
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    fixed, rest, free = {}, sum(sizes.values()), set(weights)
    while over := [s for s in free if rest * weights[s] / sum(weights[x] for x in free) > 3 * sizes[s]]:
        fixed |= {s: 3 * sizes[s] for s in over}
        rest, free = rest - sum(3 * sizes[s] for s in over), free - set(over)
    want = fixed | {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
    assert goals == pytest.approx(want) and all(abs(taken[s] - want[s]) <= 1 for s in want)
    most = plan.groupBy("row").agg(F.sum("words").alias("w")).join(sized, "row").where("w > 3 * size")
    assert most.count() == 0
    assert mix_sources(sized_documents(documents()))[0].count() == 0


def test_mix_does_not_depend_on_how_files_are_split(spark, documents, scratch_dir):
    rng = random.Random(16)
    rows = [(n, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 90))), None, rng.choice("abc")) for n in range(400)]
    documents(*rows).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    found = []
    for size in ("128m", "2k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted((r.doc_id, r.taken) for r in source_mix_report(spark, scratch_dir).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(found[0]) == 400


def test_shards_are_even_and_stable(documents):
    names = [f"s{n}" for n in range(10)]
    whole, fewer = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert max(Counter(whole).values()) - min(Counter(whole).values()) <= 1
    assert sum(a != b for a, b in zip(whole, fewer, strict=True) if a != 9) < 150
    placed = place(documents("a", "a", (None, "b", None, None)).withColumn("slot", F.lit("old")), names, slots=1009).collect()
    assert len(placed) == 3 and all(r.shard == names[whole[r.slot]] for r in placed)
    with pytest.raises(ValueError):
        fill_table(names, 1000)


def test_texts_stay_when_none_has_a_language(spark, documents):
    docs = documents((1, "some words", None, "a"), (2, "été", None, "a"), (3, "12 !", None, "a"), (4, None, None, "a"))
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {(1, None), (2, None)}


def test_pipeline_stages_keep_the_columns(spark, documents):
    """Columns with the names that stages use inside come back as they were."""
    rng = random.Random(8)
    fresh = lambda: " ".join(f"word{rng.randint(0, 999)}x" for _ in range(60))
    base = fresh()
    docs = documents(*[fresh() for _ in range(10)], base, *variants(rng, base, 2), "123", None, "", fresh() + "\n" + base)
    clashes = ["score", "lang_pred", "keep", "lines_dropped", "lines_before", "_doc", "_body", "doc", "body", "place", "draw", "others", "a.b"]
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in clashes})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, "")
        if name != "pack":
            assert found.columns == columns
            rows = found.collect()
            assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in clashes) and rows
            docs = spark.createDataFrame(rows, found.schema)
    assert found.count() == 1 and set(found.first().doc_ids) <= {*range(11), 16}


def test_pipeline_run(spark, documents, scratch_dir):
    """Copies and texts without words go; every token of the others is in a sequence, also after an empty table."""
    rng = random.Random(18)
    texts = [" ".join(f"word{rng.randint(0, 9999)}x" for _ in range(200)) for _ in range(30)]
    documents(*texts, texts[3], texts[4], "12 34", None).write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {d for r in found for d in r.doc_ids} == set(range(30))
    assert all(sum(r.lengths) == len(r.input_ids) <= 4096 for r in found)
    documents().write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
