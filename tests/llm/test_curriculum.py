from collections import defaultdict

import pytest

from starload.llm.curriculum import plan_mix, schedule_areas, time_of_demand, training_order

SCHEDULES = ((4.5, 1.5), (1.0, 1.0), (1.0, 3.0))


def targets(sizes, weights, budget, most):
    """Shares the excess of full sources again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = budget * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        level = (left - sum(full.values())) / max(1e-12, sum(weight[s] for s in open_))
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}


def test_takes_come_near_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), ["big", "big", "b", "c", None, "É", "tiny"][i % 7 if i % 70 else 6]) for i in range(2100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = plan_mix(docs, SCHEDULES).collect()
    size, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.times <= 2 and len(r.positions) == r.times and all(0 <= p <= 1 for p in r.positions)
        size[r.source] += r.size
        taken[r.source] += r.size * r.times
    want = targets(size, [3, 1, 2], 1.5, 2)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == size[r.source]
    for s, t in want.items():
        assert abs(taken[s] - t) <= 40, s


def test_positions_follow_the_schedule(spark):
    assert schedule_areas((4.5, 1.5)) == [0, 3]
    share = spark.range(1, 10).selectExpr("id / 10D as u")
    for schedule in [(4.5, 1.5), (1, 1), (0, 2, 2, 0), (1, 3)]:
        for u, t in share.select("u", time_of_demand(schedule, share.u)).collect():
            steps = [i / 20000 for i in range(int(t * 20000))]
            n = len(schedule) - 1
            at = lambda x: schedule[int(x * n)] + (schedule[int(x * n) + 1] - schedule[int(x * n)]) * (x * n - int(x * n))
            assert sum(map(at, steps)) / 20000 == pytest.approx(u * schedule_areas(schedule)[-1], abs=2e-3)


def test_order_repeats_documents_and_reruns_agree(odd_docs):
    planned = plan_mix(odd_docs, SCHEDULES)
    assert planned.count() == odd_docs.count()
    rows = training_order(planned).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert len(rows) == sum(r.times for r in planned.collect())
    again = training_order(plan_mix(odd_docs.repartition(3), SCHEDULES)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert plan_mix(odd_docs.limit(0), SCHEDULES).count() == 0


def test_positions_count_the_words_before(spark):
    # One source, most of it in three long documents; its weight is constant.
    docs = spark.createDataFrame([(i, "w " * (5000 if i < 3 else 1 + i % 9), "s") for i in range(200)], "doc_id long, text string, source string")
    before = 0
    for r in sorted(plan_mix(docs, [(1.0, 1.0)]).collect(), key=lambda r: r.positions[0]):
        assert r.positions[0] == pytest.approx(before / r.target)
        before += r.size
