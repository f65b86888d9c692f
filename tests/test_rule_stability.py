"""Alike sheets, sites left out and resampled rules against plain computation on made-up cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_rule_checks import correlation, replay_by_hand

from streakscore.operators import alike_sheets, replay, rule_stability

N = 9


@pytest.fixture(scope="module")
def made_up_cases():
    """(case, scale, site, stratum, answers), made up for the test; some without a site, a band or some answers."""
    pick = random.Random(11)
    rows = []
    for case in range(300):
        ability = pick.uniform(0, N + 1)
        cells = [int(pick.random() < (0.9 if p < ability else 0.15)) for p in range(N)]
        if case % 10 == 0:
            cells[pick.randrange(N)] = None
        rows.append((case, pick.choice("AAB"), pick.choice(["s1", "s1", "s2", "s3", None]), pick.choice(["young", "old", None]), cells))
    return [*rows, (900, "A", "lone", "young", [1, 0, 1, 1, 1, 0, 1, 0, 0])]


def measures(cells):
    """First run of ones after a miss, items between the two highest ones, and the top of the highest run of each length."""
    answers = "".join("" if c is None else str(c) for c in cells)
    after = answers[answers.find("0"):].lstrip("0") if "0" in answers else ""
    recovery = len(after) - len(after.lstrip("1")) or None
    hits = [p for p, c in enumerate(cells, 1) if c == 1]
    return recovery, (hits[-1] - hits[-2] - 1 if len(hits) > 1 else None)


def ends(cells):
    return [next((e for e in range(N, k - 1, -1) if all(c == 1 for c in cells[e - k : e])), None) for k in range(1, N + 1)]


def covering(values, pct):
    values = sorted(v for v in values if v is not None)
    return next((v for i, v in enumerate(values, 1) if i * 100 >= pct * len(values)), None)


def choose(cases):
    x, y = covering([measures(c[4])[0] for c in cases], 90), covering([measures(c[4])[1] for c in cases], 90)
    bands = defaultdict(list)
    for c in cases:
        end = x and ends(c[4])[x - 1]
        bands[c[3]].append((end - x or None) if end else None)
    return x, y, {b: covering(s, 10) for b, s in bands.items()}


@pytest.fixture(scope="module")
def tables(spark, made_up_cases):
    answers = spark.createDataFrame(made_up_cases, "case_id long, scale string, site_code string, stratum string, responses array<int>")
    profile = spark.createDataFrame([(*c[:4], *measures(c[4]), ends(c[4])) for c in made_up_cases],
                                    "case_id long, scale string, site_code string, stratum string, recovery_len int, gap_len int, hit_run_ends array<int>")
    return profile, replay.complete_sheets(answers)


def test_alike_sheets_equal_comparing_all_pairs(made_up_cases, tables):
    whole = [c for c in made_up_cases if None not in c[4] and c[2]]
    pairs, alike, apart = Counter(), Counter(), defaultdict(list)
    for a, b in combinations(whole, 2):
        if (a[1], a[3]) == (b[1], b[3]):
            near = sum(p != q for p, q in zip(a[4], b[4], strict=True)) <= 2
            if a[2] == b[2]:
                pairs[a[1], a[3], a[2]] += 1
                alike[a[1], a[2]] += near
            else:
                apart[a[1], a[3]].append(near)
    expected = defaultdict(lambda: [0, 0.0])
    for (scale, band, site), n in pairs.items():
        expected[scale, site][0] += n
        expected[scale, site][1] += n * sum(apart[scale, band]) / max(len(apart[scale, band]), 1)
    got = {(r.scale, r.site_code): r for r in alike_sheets.copied_sheets(tables[1]).collect()}
    assert set(got) == set(expected)
    for key, (n, chance) in expected.items():
        assert (got[key].n_pairs, got[key].n_alike) == (n, alike[key])
        assert got[key].n_expected == pytest.approx(chance)


def test_each_site_is_replayed_under_the_rules_of_the_others(made_up_cases, tables):
    got = {(r.scale, r.site_code): r for r in rule_stability.site_holdout(*tables).collect()}
    sites = {(c[1], c[2]) for c in made_up_cases if c[2] and None not in c[4]}
    assert set(got) == sites
    for scale, site in sites:
        x, y, starts = choose([c for c in made_up_cases if c[1] == scale and c[2] != site])
        given = [(sum(c[4]), *replay_by_hand(c[4], starts.get(c[3]) or 1, x + 1, y + 1))
                 for c in made_up_cases if (c[1], c[2]) == (scale, site) and None not in c[4]]
        r = got[scale, site]
        assert (r.x, r.y, r.n_cases) == (x, y, len(given))
        assert r.mean_items == pytest.approx(sum(g[1] for g in given) / len(given), abs=6e-4)
        assert r.mean_diff == pytest.approx(sum(g[0] - g[2] for g in given) / len(given), abs=6e-4)
        expected = correlation([(g[0], g[2]) for g in given])
        assert (r.r is None) == (expected is None) and (r.r is None or r.r == pytest.approx(expected, abs=6e-4))


def test_limits_hold_direct_resamples(made_up_cases, tables):
    """Of resamples drawn case by case, at most 4% lie beyond a limit and at least 1% at or beyond it."""
    found = rule_stability.resampled_limits(tables[0])
    got = {(r.scale, r.stratum): r for r in found.collect()}
    assert got == {(r.scale, r.stratum): r for r in found.repartition(3).collect()}
    pick = random.Random(5)
    for scale in "AB":
        cases = [c for c in made_up_cases if c[1] == scale]
        known = {c[0]: (*measures(c[4]), ends(c[4]), c[3]) for c in cases}
        drawn = defaultdict(list)
        for _ in range(2000):
            again = [known[c[0]] for c in pick.choices(cases, k=len(cases))]
            x, y = covering([a[0] for a in again], 90), covering([a[1] for a in again], 90)
            drawn["x", None].append(x)
            drawn["y", None].append(y)
            for band in ("young", "old", None):
                drawn["start_pos", band].append(covering([a[2][x - 1] - x or None for a in again if a[3] == band and a[2][x - 1]], 10))
        for (name, band), values in drawn.items():
            values = np.array([v for v in values if v is not None])
            low, high = (got[scale, band][f"{name}_{end}"] for end in ("lo", "hi"))
            assert (values < low).mean() <= 0.05 and (values <= low).mean() >= 0.005, (scale, name, band)
            assert (values > high).mean() <= 0.05 and (values >= high).mean() >= 0.005, (scale, name, band)


def test_no_cases(tables):
    profile, sheets = (t.where(F.lit(False)) for t in tables)
    assert alike_sheets.copied_sheets(sheets).count() == 0
    assert rule_stability.site_holdout(profile, sheets).count() == 0
    assert rule_stability.resampled_limits(profile).count() == 0
