"""Missing responses, age-band limits and degenerate groups."""

from __future__ import annotations

import pytest

from streakscore.testing.patterns import long_from_patterns
from streakscore.config import RuleLengths
from streakscore.functions import age_stratum
from streakscore.operators import runs, scoring
from streakscore.operators.profile import case_profile

MISSING = {
    "gap_in_run": "0111.11000",
    "under_basal": ".011111010",
    "over_ceiling": "1100000.10",
    "after_zero": "10.1101000",
    "all_missing": "..........",
}
N = None
# case: recovery, basal, ceiling, raw, rescored (runs skip missing cells)
EXPECTED_SKIP = {
    "gap_in_run": (3, 7, N, N, 7),
    "under_basal": (5, 7, N, N, 8),
    "over_ceiling": (N, N, 7, N, 2),
    "after_zero": (N, N, N, N, N),
    "all_missing": (N, N, N, N, N),
}


@pytest.fixture(scope="module")
def long(spark):
    return long_from_patterns(spark, MISSING, age=40.0)


def test_missing_cells_skip_mode(long):
    prof = {r.case_id: r for r in case_profile(long, ["case_id"], RuleLengths()).collect()}
    totals = {r.case_id: r for r in scoring.score_totals(long, ["case_id"]).collect()}
    for case, (rec, basal, ceiling, raw, rescored) in EXPECTED_SKIP.items():
        p, t = prof[case], totals[case]
        assert (p.recovery_len, p.basal_pos, p.ceiling_pos) == (rec, basal, ceiling), case
        assert (t.raw_total, t.rescored_total) == (raw, rescored), case


def test_missing_cells_break_mode(long):
    prof = {r.case_id: r for r in
            case_profile(long, ["case_id"], RuleLengths(), missing="break").collect()}
    assert prof["gap_in_run"].basal_pos is None
    assert prof["under_basal"].basal_pos == 7


def test_run_length_skips_missing(spark):
    long = long_from_patterns(spark, {"c": "11.10.0"})
    got = [r.run_pos for r in runs.with_run_length(long).orderBy("pos").collect()]
    assert got == [1, 2, None, 3, 1, None, 2]


def test_rises_and_unknown(spark):
    # 0 then NULL: the rise at position 2 cannot be decided.
    long = long_from_patterns(spark, {"c": "0.11"})
    rows = runs.with_rises(long).orderBy("pos").collect()
    assert [(r.rises, r.unknown) for r in rows] == [(0, False), (0, True), (0, True), (0, True)]
    long = long_from_patterns(spark, {"c": "1011"})
    rows = runs.with_rises(long).orderBy("pos").collect()
    assert [(r.rises, r.unknown) for r in rows] == [(0, False), (0, False), (1, False), (1, False)]


@pytest.mark.parametrize("age, band", [
    (-1.0, "0-0 to 1-11"), (0.0, "0-0 to 1-11"), (23.0, "0-0 to 1-11"),
    (24.0, "2-0 to 3-11"), (47.0, "2-0 to 3-11"), (48.0, "4-0 to 5-11"), (71.0, "4-0 to 5-11"),
    (72.0, "6-0+"), (258.0, "6-0+"), (23.5, None), (47.5, None), (71.5, None), (259.0, None),
    (None, None),
])
def test_age_bands(spark, age, band):
    df = spark.createDataFrame([(age,)], "age double")
    assert df.select(age_stratum("age")).first()[0] == band


def test_degenerate_agreement_groups(spark):
    totals = spark.createDataFrame([
        ("one", 10, 12),
        ("constant", 5, 5), ("constant", 5, 7),
        ("missing", 3, 3), ("missing", None, 4),
        ("fine", 1, 2), ("fine", 2, 2), ("fine", 5, 4),
    ], "stratum string, raw_total long, rescored_total long")
    got = {r.stratum: (r.r, r.mean_diff) for r in scoring.agreement(totals).collect()}
    assert got["one"] == (None, -2.0)
    assert got["constant"] == (None, -1.0)
    assert got["missing"] == (None, None)
    assert got["fine"][0] is not None and got["fine"][1] == 0.0


def test_agreement_over_complete_cases(spark):
    import math

    # Made-up totals: group "a" has an incomplete case, "b" one complete case,
    # "c" no spread in the rescored totals.
    rows = [("a", 10, 11), ("a", 12, 12), ("a", 15, 17), ("a", None, 9), ("a", 20, 19),
            ("b", 5, 5), ("b", None, None), ("c", 3, 4), ("c", 5, 4)]
    totals = spark.createDataFrame(rows, "scale string, raw_total long, rescored_total long")
    got = {r.scale: r for r in scoring.agreement(totals, by=("scale",), counts=True,
                                                 complete_only=True).collect()}
    strict = {r.scale: r for r in scoring.agreement(totals, by=("scale",)).collect()}

    xs, ys = [10, 12, 15, 20], [11, 12, 17, 19]
    mx, my = sum(xs) / 4, sum(ys) / 4
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    r = cov / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert (got["a"].n_cases, got["a"].n_complete) == (5, 4)
    assert got["a"].r == pytest.approx(round(r, 3))
    assert got["a"].mean_diff == pytest.approx(round(sum(x - y for x, y in zip(xs, ys)) / 4, 3))
    assert strict["a"].r is None and strict["a"].mean_diff is None
    assert (got["b"].n_complete, got["b"].r, got["b"].mean_diff) == (1, None, 0.0)
    assert got["c"].r is None and got["c"].mean_diff == 0.0
