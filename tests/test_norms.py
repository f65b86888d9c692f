"""Reliability, item order, odd patterns and age norms against plain computation over made-up cases."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest

from streakscore.operators import norms, replay


@pytest.fixture(scope="module")
def made_up_cases():
    """Answers made up for the test, with missing, constant and invalid ones, odd ages, and groups of one case."""
    pick = random.Random(12)
    rows = []
    for case in range(240):
        scale, n = pick.choice([("A", 9), ("B", 4)])
        cells = [int(pick.random() < 0.9 - 0.08 * p) for p in range(n)]
        if case % 11 == 0:
            cells[pick.randrange(n)] = pick.choice([None, 9])
        rows.append((case, scale, pick.choice([None, -1.0, 0.0, 3.0, 9.5, 20.0, 257.0, 258.0, 300.0]), pick.choice(["young", None]), cells))
    return [*rows, (900, "A", 100.0, "single", [1, 0] * 4 + [1]), (901, "B", 100.0, "equal", [1] * 4), (902, "B", 100.0, "equal", [1] * 4)]


@pytest.fixture(scope="module")
def frame(spark, made_up_cases):
    return spark.createDataFrame(made_up_cases, "case_id long, scale string, age_months double, stratum string, responses array<int>").repartition(3)


def test_reliability(frame, made_up_cases):
    groups = defaultdict(list)
    for _, scale, _, band, cells in made_up_cases:
        if set(cells) <= {0, 1}:
            groups[scale, band].append(cells)
    got = {(r.scale, r.stratum): r for r in norms.reliability(replay.complete_sheets(frame)).collect()}
    assert set(got) == set(groups)
    for key, cells in groups.items():
        totals, k = [sum(c) for c in cells], len(cells[0])
        assert got[key].n_cases == len(cells)
        if len(set(totals)) < 2:
            assert (got[key].alpha, got[key].sem) == (None, None)
            continue
        variance = statistics.variance(totals)
        alpha = k / (k - 1) * (1 - sum(statistics.variance(x) for x in zip(*cells, strict=True)) / variance)
        assert got[key].alpha == pytest.approx(alpha)
        assert got[key].sem == pytest.approx(math.sqrt(variance * (1 - alpha)))


def pooled(rates, weights):
    """Rates that never rise, by merging neighbours out of order."""
    blocks = []
    for rate, weight in zip(rates, weights, strict=True):
        blocks.append([rate, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] < blocks[-1][0]:
            r, w, n = blocks.pop()
            q, v, m = blocks.pop()
            blocks.append([(r * w + q * v) / (w + v), w + v, n + m])
    return [r for r, _, n in blocks for _ in range(n)]


def test_item_order(frame, made_up_cases):
    counts = defaultdict(lambda: defaultdict(list))
    for _, scale, _, band, cells in made_up_cases:
        for pos, r in enumerate(cells, 1):
            if r in (0, 1):
                counts[scale, band][pos].append(r)
    got = {(r.scale, r.stratum, r.pos): r for r in norms.item_order(frame).collect()}
    assert len(got) == sum(map(len, counts.values()))
    for (scale, band), items in counts.items():
        order = sorted(items)
        rates = [sum(items[p]) / len(items[p]) for p in order]
        for p, rate, fitted in zip(order, rates, pooled(rates, [len(items[p]) for p in order]), strict=True):
            row = got[scale, band, p]
            assert (row.n_answers, row.pass_rate, row.fitted_rate) == (len(items[p]), pytest.approx(rate), pytest.approx(fitted))


def test_misfits(frame, made_up_cases):
    misfit = {}
    for case, scale, _, _, cells in made_up_cases:
        zeros, ones = ([p for p, r in enumerate(cells) if r == x] for x in (0, 1))
        if zeros and ones:
            misfit[case, scale] = sum(z < o for z in zeros for o in ones) / (len(zeros) * len(ones)), len(zeros) + len(ones), len(ones)
    got = norms.misfits(frame).collect()
    assert {(r.case_id, r.scale) for r in got} == set(misfit)
    for r in got:
        rivals = [m for (_, scale), (m, _, _) in misfit.items() if scale == r.scale]
        assert (r.misfit, r.n_answers, r.n_correct) == misfit[r.case_id, r.scale]
        assert r.pct_below == pytest.approx(100 * sum(m < r.misfit for m in rivals) / len(rivals))


def test_age_norms(frame, made_up_cases):
    whole = [(s, a, sum(c), len(c)) for _, s, a, _, c in made_up_cases if set(c) <= {0, 1} and a is not None and 0 <= a <= 258]
    expected = {}
    for scale, n in (("A", 9), ("B", 4)):
        for month in range(259):
            group = [t for s, a, t, _ in whole if s == scale and month - 6 <= a <= month + 6]
            for total in range(n + 1 if group else 0):
                lower = sum(t < total for t in group) + sum(t == total for t in group) / 2
                expected[scale, month, total] = (len(group), pytest.approx(100 * lower / len(group)))
    got = {(r.scale, r.age_months, r.raw_total): (r.n_cases, r.percentile) for r in norms.age_norms(replay.complete_sheets(frame)).collect()}
    assert got == expected
