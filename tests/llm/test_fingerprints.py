"""Fingerprints and the search for close ones, against plain Python."""

import random

import numpy as np
import pytest

from trisketch.llm.fingerprints import close_fingerprints, fingerprint, likeness, majority_bits

# Made up for the tests: texts without words, too short for a term, in capitals, and repeated.
ODD = [None, "", " \n", "one", "One", "two words", "a b c d e", "漢字 テスト", "word " * 3000]


def test_fingerprints_follow_the_texts(documents):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(5000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(40)]
    halves = [a[:len(a) // 2] + b[:len(b) // 2] for a, b in zip(texts, texts[1:], strict=False)]
    prints = [r.f for r in documents(*ODD, *texts, *halves).select("doc_id", fingerprint("text").alias("f")).orderBy("doc_id").collect()]
    assert prints[0] == prints[1] == prints[2] == "0" * 32 and prints[3] == prints[4] != prints[5]
    assert all(len(p) == 32 for p in prints)
    whole, half = prints[len(ODD):len(ODD) + 40], prints[len(ODD) + 40:]
    spark = documents("x").sparkSession
    pairs = spark.createDataFrame(list(zip(whole, half, whole[1:], strict=False)), "a string, b string, c string")
    found = pairs.select(likeness("a", "b").alias("half"), likeness("a", "c").alias("other"), likeness("a", "a").alias("same")).collect()
    assert all(0 <= r.other < r.half < 1 and r.same == 1 for r in found)
    assert 0.35 < np.mean([r.half for r in found]) < 0.65 and np.mean([r.other for r in found]) < 0.2


def test_majority_of_many_terms():
    rng = np.random.default_rng(1)
    hashes, ends = rng.integers(0, 1 << 63, 3000, np.uint64), np.array([0, 0, 1, 256, 511, 511, 3000])
    one = majority_bits(hashes, ends)
    for n, (low, high) in enumerate(zip(ends, ends[1:], strict=False)):
        alone = majority_bits(hashes[low:high], np.array([0, high - low]))
        assert (alone[0] == one[n]).all()
    assert not one[0].any() and not one[4].any() and one[1].any()


@pytest.mark.parametrize("radius,chunk", [(3, 4096), (3, 7), (0, 5), (6, 50)])
def test_close_fingerprints_equal_a_comparison_of_all(spark, radius, chunk):
    """Groups of fingerprints around common centres, with copies."""
    rng = random.Random(radius)
    made = []
    for _ in range(12):
        centre = rng.getrandbits(128)
        for _ in range(rng.randint(1, 25)):
            made.append(centre ^ sum(1 << n for n in rng.sample(range(128), rng.randint(0, 5))))
    made += rng.choices(made, k=40) + [0, (1 << 128) - 1]
    rows = [(n, f"{m:032x}") for n, m in enumerate(made)]
    found = {r.fingerprint: tuple(r)[1:] for r in close_fingerprints(
        spark.createDataFrame([*rows, (None, None)], "doc_id long, fingerprint string"), radius, chunk).collect()}
    assert len(found) == len(set(made))
    for value in set(made):
        near = [n for n, m in enumerate(made) if (m ^ value).bit_count() <= radius]
        copies = made.count(value)
        assert found[f"{value:032x}"] == (copies, len(near) - copies, near[0])
    assert close_fingerprints(spark.createDataFrame([], "doc_id long, fingerprint string")).count() == 0
