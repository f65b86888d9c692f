"""Replays, mode bias and item difficulties against plain step-by-step computation."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from streakscore.operators import calibration, item_checks, replay
from streakscore.plans import rule_checks


def replay_by_hand(cells, s, start_rule, stop_rule):
    """Items given, one after the other, from position s upward and, after an early miss, downward."""
    n, hi, zeros = len(cells), s - 1, 0
    while hi < n and zeros < stop_rule:
        hi += 1
        zeros = zeros + 1 if cells[hi - 1] == 0 else 0
    lo, ones = s, 0
    if 0 in cells[s - 1 : s - 1 + start_rule]:
        while lo > 1 and ones < start_rule:
            lo -= 1
            ones = ones + 1 if cells[lo - 1] == 1 else 0
    return hi - lo + 1, lo - 1 + sum(cells[lo - 1 : hi])


def start_by_hand(cells, k):
    ends = [e for e in range(k - 1, len(cells) + 1) if all(cells[e - k + 1 : e])]
    return (max(ends) - k + 1 or None) if ends else None


def correlation(pairs):
    n = len(pairs)
    a, b = (sum(p[i] for p in pairs) / n for i in (0, 1))
    top = sum((x - a) * (y - b) for x, y in pairs)
    below = math.sqrt(sum((x - a) ** 2 for x, _ in pairs) * sum((y - b) ** 2 for _, y in pairs))
    return top / below if n > 1 and below else None


@pytest.fixture(scope="module")
def made_up_tests():
    """Answers made up for the test: two scales, two bands and none, constant, missing and invalid answers."""
    pick = random.Random(4)
    rows = []
    for case in range(260):
        scale, n = pick.choice([("A", 12), ("B", 5)])
        ability = pick.uniform(-2, n + 2)
        cells = [int(pick.random() < 1 / (1 + math.exp(0.9 * (p - ability)))) for p in range(n)]
        if case % 9 == 0:
            cells[pick.randrange(n)] = None
        if case == 50:
            cells[0] = 9
        rows.append((case, scale, pick.choice(["young", "old", None]), cells))
    return [*rows, (900, "A", "single", [1, 0] * 6)]


def test_run_profile_measures_each_case_alone(spark, made_up_tests, monkeypatch):
    """No window or shuffle, so a task's memory does not grow with the cases."""
    monkeypatch.setattr(rule_checks, "materialize", lambda df: df)
    frame = spark.createDataFrame(made_up_tests, "case_id long, scale string, stratum string, responses array<int>")
    items = SimpleNamespace(scales={"A": SimpleNamespace(n=12), "B": SimpleNamespace(n=5)})
    profile = rule_checks.run_profile(frame, items)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan and "Sort" not in plan
    assert profile.count() == len(made_up_tests)


def test_replay_equals_giving_items_one_by_one(spark, made_up_tests):
    frame = spark.createDataFrame(made_up_tests, "case_id long, scale string, stratum string, responses array<int>")
    got = replay.replay_rule_lengths(replay.complete_sheets(frame), (2, 3, 5, 8)).collect()
    groups = defaultdict(list)
    for _, scale, stratum, cells in made_up_tests:
        if set(cells) <= {0, 1}:
            groups[scale, stratum].append(cells)
    assert {(r.scale, r.stratum, r.rule_length) for r in got} == {(*g, k) for g in groups for k in (2, 3, 5, 8)}
    for r in got:
        every, k = groups[r.scale, r.stratum], r.rule_length
        starts = sorted(s for s in (start_by_hand(c, k) for c in every) if s)
        s = next((x for i, x in enumerate(starts, 1) if i * 100 >= 10 * len(starts)), 1)
        given = [replay_by_hand(c, s, k, k) for c in every]
        pairs = [(sum(c), total) for c, (_, total) in zip(every, given, strict=True)]
        expected = correlation(pairs)
        assert (r.start_pos, r.n_cases) == (s, len(every))
        assert r.mean_items == pytest.approx(sum(n for n, _ in given) / len(every), abs=6e-4)
        assert r.mean_diff == pytest.approx(sum(a - b for a, b in pairs) / len(every), abs=6e-4)
        assert (r.r is None) == (expected is None)
        assert r.r is None or r.r == pytest.approx(expected, abs=6e-4)


def test_rule_lengths_below_two_are_refused(spark):
    with pytest.raises(ValueError, match="at least 2"):
        replay.replay_rule_lengths(spark.range(1), (1, 2))


def test_mode_bias_of_a_hand_worked_table(spark):
    """Total 1: item 1 is right for 3 of 4 paper and 1 of 3 tablet cases; case 1 counts in both modes."""
    sheets = [(True, [1, 0])] * 3 + [(True, [0, 1])] + [(False, [1, 0])] + [(False, [0, 1])] * 2 + [(True, [1, 1]), (False, [0, 0])]
    rows = [("A", paper, cells, sum(cells)) for paper, cells in sheets] + [("B", True, [1, 0], 1)]
    frame = spark.createDataFrame(rows, "scale string, on_paper boolean, responses array<int>, raw_total int")
    got = {r.pos: r for r in item_checks.mode_bias(frame).collect()}
    assert set(got) == {1, 2}
    assert (got[1].n_paper, got[1].n_tablet) == (5, 4)
    assert got[1].odds_ratio == pytest.approx((3 * 2 / 7) / (1 * 1 / 7))
    assert got[2].odds_ratio == pytest.approx((1 * 1 / 7) / (3 * 2 / 7))
    alone = frame.where("raw_total = 1 and (not on_paper or responses[0] = 1)").where("scale = 'A'")
    assert {r.odds_ratio for r in item_checks.mode_bias(alone).where("pos = 1").collect()} == {None}


def test_difficulties_fit_every_case_and_item(spark, made_up_tests):
    # An item that all pass, one that all miss, and cases that are mixed only through these two.
    rows = [(scale, [*cells, 1, 0]) for _, scale, _, cells in made_up_tests] + [("A", [1] * 13 + [0]), ("A", [0] * 12 + [1, 0])]
    # A scale in which no case passes a harder item after missing an easier one.
    rows += [("C", x) for x in ([1, 0, 0], [1, 1, 0], [1, 0, 0])]
    found = calibration.item_difficulties(spark.createDataFrame(rows, "scale string, responses array<int>").repartition(3))
    assert [d for _, d in found["C"]] == [None] * 3
    for scale, n in (("A", 12), ("B", 5)):
        cells = [x for s, x in rows if s == scale]
        assert [k for k, _ in found[scale]] == [sum(c[i] in (0, 1) for c in cells) for i in range(n + 2)]
        d = [x for _, x in found[scale]]
        assert d[n:] == [None, None]
        assert math.prod(d[:n]) == pytest.approx(1, rel=1e-6)
        chances, right = [0.0] * n, [0] * n
        for c in cells:
            answered = [i for i in range(n) if c[i] in (0, 1)]
            total = sum(c[i] for i in answered)
            if not 0 < total < len(answered):
                continue
            low, high = 1e-12, 1e12
            for _ in range(200):
                a = math.sqrt(low * high)
                low, high = (low, a) if sum(a / (a + d[i]) for i in answered) > total else (a, high)
            for i in answered:
                chances[i] += a / (a + d[i])
                right[i] += c[i]
        assert chances == pytest.approx(right, rel=1e-4)


def test_no_cases(spark):
    empty = spark.createDataFrame([], "scale string, stratum string, responses array<int>")
    assert calibration.item_difficulties(empty) == {}
    assert replay.replay_rule_lengths(replay.complete_sheets(empty), (2,)).count() == 0
    assert item_checks.mode_bias(empty.select("scale", F.lit(True).alias("on_paper"), "responses", F.lit(1).alias("raw_total"))).count() == 0
