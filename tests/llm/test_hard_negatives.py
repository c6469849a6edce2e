"""Hard negatives against a plain search of all rows."""

import math
import random

import pytest

from trisketch.llm import hard_negatives
from trisketch.llm.hard_negatives import mine_hard_negatives
from trisketch.session import materialize

VECTORS = "id long, label int, vector array<float>, score string, rank int"


def plain_search(rows, every):
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, a in known:
        if anchor % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v, strict=False)), i, other) for i, other, v in known if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(i, -s) for s, i, other in ranked if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(anchor, positive, n, i, -score, s) for n, (i, s) in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,spread", [(5, 1.0), (64, 1.0), (2048, 1.0), (64, 2e6)])
def test_mined_rows_equal_a_plain_search(spark, monkeypatch, size, spread):
    """Few distinct values, so that ties, zero scores and copies are common; one label holds most rows."""
    monkeypatch.setattr(hard_negatives, "BLOCK", size)
    monkeypatch.setattr(hard_negatives, "ANCHORS", max(2, size // 8))
    rng = random.Random(size)
    rows = [(n, rng.choice([0, 0, 0, 0, 1, 2]), [rng.choice([-0.5, 0.0, 0.0, 0.25, 1.0]) * spread for _ in range(6)]) for n in range(200)]
    # Made up for the test: rows that take no part, an empty vector and a short one.
    rows += [(200, 1, None), (201, None, [1.0] * 6), (202, 0, [1.0, None]), (203, 0, [math.nan] * 6), (204, 2, [math.inf]), (205, 1, []),
             (206, 1, [1.0, 1.0]), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*row, "x", 7) for row in rows], VECTORS)
    found = mine_hard_negatives(table, "id % 5 = 0")
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 5)


def test_tables_without_anchors_give_no_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(none, "id % 5 = 0").count() == 0
    one = spark.createDataFrame([(5, 1, [1.0], "x", 7)], VECTORS)
    assert mine_hard_negatives(one, "id % 5 = 0").count() == 0


def test_blocks_are_not_broadcast(spark, monkeypatch, capsys):
    """A small table's anchors are copied for every block, so their copies must not pass through one process."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 4)
    rows = materialize(spark.range(100).selectExpr("id", "id % 3 as label", "array(id, 1L) as vector"))
    pairs = hard_negatives._block_pairs(rows, rows.where("id % 5 = 0"), 100, 20)
    assert pairs.count() == 25
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
