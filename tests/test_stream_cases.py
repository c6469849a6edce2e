"""Stream statistics on a hand-checkable stream."""

import pytest
from streamdata import hash_params, settings, three_batches

from trisketch.plans.stream_queries import StreamStats, admitted_batches, batch_sizes, cutoffs_of


@pytest.fixture()
def stats(spark):
    s = settings(spark, [(1, 1, 3, 4, 1, 5, 2, 1, None)])
    return StreamStats(three_batches(spark), s, hash_params(spark))


def test_lengths_frequencies_and_f2(stats):
    lengths = stats.lengths.first()
    assert (lengths.lines, lengths.items, lengths.in_range) == (11, 11, 9)
    assert {r.item: r.freq for r in stats.freqs.collect()} == {1: 4, 2: 2, 3: 2, 5: 1}
    assert stats.distinct.first().distinct_items == 4
    f2 = stats.f2.first()
    assert int(f2.f2) == 25 and f2.f2_normalised == pytest.approx(25 / 81)


def test_kth_heavy_hitters_and_top(stats):
    assert stats.kth.first().kth == 2
    assert {r.item for r in stats.hitters.collect()} == {1, 2, 3}
    assert [(r.rank, r.item) for r in stats.top().orderBy("rank").collect()] == [(1, 1), (2, 2)]


def test_sketch_estimates_and_error(stats):
    want = {1: 4, 2: 3, 3: 2, 5: 1}
    assert {r.item: r.estimate for r in stats.cs_estimates.collect()} == want
    assert {r.item: r.estimate for r in stats.cm_estimates.collect()} == want
    err = stats.errors().first()
    assert err.hitters == 3
    assert err.cs_error == pytest.approx(1 / 6) and err.cm_error == pytest.approx(1 / 6)


def test_sketch_rows_sum_to_in_range(stats):
    per_row = {r.j: r.s for r in stats.unsigned.groupBy("j").sum("counter").withColumnRenamed("sum(counter)", "s").collect()}
    assert per_row == {0: 9, 1: 9, 2: 9}


def test_count_min_never_below_truth(spark):
    s = settings(spark, [(1, 1, 2, 2, -100, 100, 3, 1, None)])
    st = StreamStats(three_batches(spark), s, hash_params(spark))
    truth = {r.item: r.freq for r in st.freqs.collect()}
    for r in st.cm_estimates.collect():
        assert r.estimate >= truth[r.item]


def test_sketch_of_union_is_sum_of_sketches(spark):
    lines = three_batches(spark)
    s = settings(spark, [(1, 1, 3, 4, 0, 10, 2, 1, None)])
    hp = hash_params(spark)
    whole = {(r.j, r.bucket): r.counter for r in StreamStats(lines, s, hp).signed.collect()}
    first = lines.where("seq <= 5")
    rest = lines.where("seq > 5")
    parts = {}
    for part in (first, rest):
        for r in StreamStats(part, s, hp).signed.collect():
            parts[(r.j, r.bucket)] = parts.get((r.j, r.bucket), 0) + r.counter
    assert parts == whole


@pytest.mark.parametrize("threshold,batches,lines", [(4, 1, 4), (5, 2, 8), (1, 1, 4), (None, 3, 11)])
def test_take_until(spark, threshold, batches, lines):
    s = settings(spark, [(1, 1, 3, 4, 1, 5, 2, 1, threshold)])
    admitted = admitted_batches(batch_sizes(three_batches(spark)), s)
    assert admitted.count() == batches
    assert admitted.groupBy().sum("lines").first()[0] == lines
    st = StreamStats(three_batches(spark), s, hash_params(spark), cutoffs_of(admitted, s))
    assert st.lengths.first().lines == lines


def test_empty_range_gives_zeros_and_nulls(spark):
    s = settings(spark, [(1, 1, 3, 4, 100, 200, 2, 1, None)])
    st = StreamStats(three_batches(spark), s, hash_params(spark))
    report = st.report().first()
    assert report.in_range == 0 and report.distinct_items == 0
    assert report.avg_error is None and report.f2_normalised is None and report.f2_estimate_normalised is None
    assert st.kth.first().kth is None
    assert st.top().count() == 0


def test_single_kind_operators_agree_with_combined(stats):
    from trisketch.operators import sketch

    coords = stats.coords
    bound = stats.cells_bound
    signed = sorted(tuple(r) for r in sketch.count_sketch(coords).collect())
    unsigned = sorted(tuple(r) for r in sketch.count_min(coords).collect())
    assert signed == sorted(tuple(r) for r in stats.signed.collect())
    assert unsigned == sorted(tuple(r) for r in stats.unsigned.collect())
    cs = {r.item: r.estimate for r in sketch.count_sketch_estimate(coords, sketch.count_sketch(coords), bound).collect()}
    cm = {r.item: r.estimate for r in sketch.count_min_estimate(coords, sketch.count_min(coords), bound).collect()}
    both = {r.item: (r.cs_estimate, r.cm_estimate) for r in stats.estimates.collect()}
    assert {i: (cs[i], cm[i]) for i in cs} == both
