"""Hand-derived patterns of 20 items, x = y = 4.

Each expected value was worked out by hand from the rules: the first miss,
the first run of 1s after a miss, the start item (x places below the top of
the highest run of at least x ones), the two highest hits and the gap
between them, the basal (top of the highest run of x + 1 ones), the ceiling
(the (y + 1)-th 0 of the lowest run that long), and the totals over all items
and over the legacy ranges (raw from item 3, rescored from item 2).
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streakscore.testing.patterns import long_from_patterns
from streakscore.config import RuleLengths
from streakscore.operators import design, scoring
from streakscore.operators.frequency import frequency_table
from streakscore.operators.profile import case_profile, with_run_measures

PATTERNS = {
    "A": "11011110010100111101",
    "B": "11011110010111111101",
    "all_ones": "11111111111111111111",
    "all_zeros": "00000000000000000000",
    "single_one": "10000000000000000000",
    "head_four": "11110000000000000000",
    "head_five": "11111000000000000000",
    "typical": "10111110100000100100",
    "crossed": "00000011111100000000",
    "late_recovery": "11001101010101010101",
    "two_basals": "11111011111000001000",
    "two_ceilings": "10000010000010000000",
}

N = None
# case: first_miss, recovery, start, last_hit, prev_hit, gap, basal, ceiling,
#       raw, rescored, legacy raw, legacy rescored
EXPECTED = {
    "A": (3, 4, 14, 20, 18, 1, N, N, 13, 13, 11, 12),
    "B": (3, 4, 14, 20, 18, 1, 18, N, 15, 19, 13, 18),
    "all_ones": (N, N, 16, 20, 19, 0, 20, N, 20, 20, 18, 19),
    "all_zeros": (1, N, N, N, N, N, N, 5, 0, 0, 0, 0),
    "single_one": (2, N, N, 1, 1, N, N, 6, 1, 1, 0, 0),
    "head_four": (5, N, N, 4, 3, 0, N, 9, 4, 4, 2, 3),
    "head_five": (6, N, 1, 5, 4, 0, 5, 10, 5, 5, 3, 4),
    "typical": (2, 5, 3, 18, 15, 2, 7, 14, 9, 8, 8, 7),
    "crossed": (1, 6, 8, 12, 11, 0, 12, 5, 6, 5, 6, 4),
    "late_recovery": (3, 2, N, 20, 18, 1, N, N, 11, 11, 9, 10),
    "two_basals": (6, 5, 7, 17, 11, 5, 11, 16, 11, 11, 9, 10),
    "two_ceilings": (2, 1, N, 13, 7, 5, N, 6, 3, 1, 2, 0),
}


@pytest.fixture(scope="module")
def long(spark):
    return long_from_patterns(spark, PATTERNS, age=30.0)


@pytest.fixture(scope="module")
def profile(long):
    return {r.case_id: r for r in case_profile(long, ["case_id"], RuleLengths()).collect()}


@pytest.mark.parametrize("case", sorted(PATTERNS))
def test_case_measures(profile, case):
    r = profile[case]
    got = (r.first_miss_pos, r.recovery_len, r.start_pos, r.last_hit_pos, r.prev_hit_pos,
           r.gap_len, r.basal_pos, r.ceiling_pos, r.raw_total)
    assert got == EXPECTED[case][:9]


def test_totals_and_legacy_totals(long):
    full = {r.case_id: (r.raw_total, r.rescored_total)
            for r in scoring.score_totals(long, ["case_id"]).collect()}
    legacy = {r.case_id: (r.raw_total, r.rescored_total)
              for r in scoring.score_totals(long, ["case_id"], raw_first=3, rescored_first=2).collect()}
    for case, exp in EXPECTED.items():
        assert full[case] == (exp[8], exp[9]), case
        assert legacy[case] == (exp[10], exp[11]), case


def test_crossed_case_totals_its_ceiling(long):
    rows = scoring.rescore(long.where(F.col("case_id") == "crossed"), ["case_id"]).collect()
    rescored = "".join(str(r.rescored) for r in sorted(rows, key=lambda r: r.pos))
    # Ceiling (5) lies below the basal (12): the ceiling test wins above 5,
    # the basal fills everything up to 5, including the ceiling's own zeros.
    assert rescored == "11111000000000000000"


def test_frequency_tables(profile, long):
    prof = case_profile(long, ["case_id"], RuleLengths())
    rec = [(r.recovery_len, r.n, r.cum_pct) for r in
           frequency_table(prof, "recovery_len").orderBy("recovery_len").collect()]
    assert rec == [(1, 1, 14.2857), (2, 1, 28.5714), (4, 2, 57.1429), (5, 2, 85.7143), (6, 1, 100.0)]
    gaps = [(r.gap_len, r.n, r.cum_pct) for r in
            frequency_table(prof, "gap_len").orderBy("gap_len").collect()]
    assert gaps == [(0, 4, 40.0), (1, 3, 70.0), (2, 1, 80.0), (5, 2, 100.0)]
    starts = [(r.start_pos, r.n) for r in
              frequency_table(prof, "start_pos").orderBy("start_pos").collect()]
    assert starts == [(1, 1), (3, 1), (7, 1), (8, 1), (14, 2), (16, 1)]


def test_agreement_full_and_legacy(long):
    full = scoring.agreement(scoring.score_totals(long, ["case_id"])).collect()
    legacy = scoring.agreement(scoring.score_totals(long, ["case_id"], raw_first=3, rescored_first=2)).collect()
    assert [(r.r, r.mean_diff) for r in full] == [(0.982, 0.0)]
    assert [(r.r, r.mean_diff) for r in legacy] == [(0.97, -0.5)]


def test_choose_rule_lengths(long):
    prof = case_profile(long, ["case_id"], RuleLengths())
    row = design.choose_rule_lengths(prof, 90).collect()
    assert [(r.x, r.y, r.start_rule, r.stop_rule) for r in row] == [(6, 5, 7, 6)]


def test_band_start_reversal_and_span(spark, long):
    banded = long.withColumn("stratum", F.lit("band"))
    band_starts = spark.createDataFrame([("band", 8)], "stratum string, start_pos int")
    cov = design.reversal_coverage(banded, band_starts).collect()
    # Eleven cases miss below item 8; all but 'crossed' also miss in 8..12.
    assert [(r.n_need, r.n_caught) for r in cov] == [(11, 10)]
    span = {r.case_id: (r.lo, r.hi) for r in design.administered_span(banded, band_starts).collect()}
    assert span["typical"] == (3, 14)
    assert span["two_basals"] == (7, 16)
    assert span["all_ones"] == (8, 20)
    assert span["all_zeros"] == (1, 8)
    assert span["A"] == (1, 20)


def test_band_start_item_is_the_ten_percent_point(spark):
    starts = spark.createDataFrame(
        [(f"c{i}", "band", p) for i, p in enumerate([3, 5, 5, 7, 7, 7, 9, 9, 9, 9, None])],
        "case_id string, stratum string, start_pos int")
    rows = design.stratum_start_items(starts, 10).collect()
    # Ten starts: the running count first reaches 10% (one case) at item 3.
    assert [(r.stratum, r.start_pos, r.start_item) for r in rows] == [("band", 3, "i03")]
    rows = design.stratum_start_items(starts, 30).collect()
    assert [r.start_pos for r in rows] == [5]


def _span_by_hand(text: str, s: int | None, x: int, y: int):
    """lo, hi, n_skipped from the rule definitions, by scanning the pattern."""
    n = len(text)
    if s is None:
        return None, None, None
    lo = max((p for p in range(1, s + 1)
              if p + x <= n and all(text[q - 1] == "1" for q in range(p, p + x + 1))), default=1)
    hi = min((p for p in range(s, n + 1)
              if p - y >= 1 and all(text[q - 1] == "0" for q in range(p - y, p + 1))), default=n)
    return lo, hi, n - (hi - lo + 1)


def test_span_with_lengths_per_case(spark):
    # Made-up cases with their own start and run lengths, missing cells and
    # runs that touch both ends.
    cases = {
        "a": ("11011110010100111101", 8, 4, 4),
        "b": ("1111.111000.000000111", 10, 3, 2),
        "c": ("0000000000", 5, 2, 6),
        "d": ("1111111111", 10, 1, 1),
        "e": ("10101..0101", 6, 1, 1),
        "f": ("110011", None, 2, 2),
    }
    long = long_from_patterns(spark, {k: v[0] for k, v in cases.items()})
    params = spark.createDataFrame([(k, v[1], v[2], v[3]) for k, v in cases.items()],
                                   "case_id string, s int, x int, y int")
    got = {r.case_id: (r.lo, r.hi, r.n_skipped)
           for r in design.administered_span_by_rules(long.join(params, "case_id")).collect()}
    assert got == {k: _span_by_hand(*v) for k, v in cases.items()}


def test_span_with_lengths_per_case_matches_fixed_rules(spark, long):
    banded = long.withColumn("stratum", F.lit("band"))
    band_starts = spark.createDataFrame([("band", 8)], "stratum string, start_pos int")
    fixed = {r.case_id: (r.lo, r.hi, r.n_skipped)
             for r in design.administered_span(banded, band_starts).collect()}
    per_row = long.withColumns({"s": F.lit(8), "x": F.lit(4), "y": F.lit(4)})
    by_rules = {r.case_id: (r.lo, r.hi, r.n_skipped)
                for r in design.administered_span_by_rules(per_row).collect()}
    assert by_rules == fixed


def test_run_measures_of_whole_cases_match_the_long_profile(spark):
    """Made-up random cases with many missing cells, measured from one row each."""
    import random

    pick = random.Random(3)
    cases = {f"c{i}": "".join(pick.choices("0011111.", k=pick.choice((1, 2, 9, 20)))) for i in range(400)}
    arrays = [(k, [None if c == "." else int(c) for c in v]) for k, v in cases.items()]
    measured = with_run_measures(spark.createDataFrame(arrays, "case_id string, responses array<int>"), 21)
    plan = measured._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan
    got = {r.case_id: r for r in measured.collect()}
    long = long_from_patterns(spark, cases)
    for x in (1, 3, 6):
        for r in case_profile(long, ["case_id"], RuleLengths(x=x)).collect():
            row = got[r.case_id]
            assert (row.recovery_len, row.gap_len, row.hit_run_ends[x - 1]) == (r.recovery_len, r.gap_len, r.start_end), cases[r.case_id]


def test_sheets_are_taken_apart_after_the_join(spark, data_root):
    from streakscore.plans import paper_reports

    found = paper_reports.expand_case_responses(spark, f"{data_root}/sf0.001")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Join LeftOuter")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_transpose_cases_shows_the_two_lowest_clean_sheets(spark, data_root):
    import os

    from streakscore.plans import paper_reports

    folder = os.path.join(data_root, "sf0.001")
    sheets = spark.read.parquet(os.path.join(folder, "phy_scored_items.parquet")).collect()
    items = [c for c in sheets[0].asDict() if c not in ("IDnum", "age_in_months")]
    distinct = {tuple(r) for r in sheets}
    per_id = defaultdict(list)
    for row in distinct:
        per_id[row[0]].append(row)
    clean = sorted(i for i, rows in per_id.items() if len(rows) == 1)[:2]
    got = paper_reports.transpose_cases(spark, folder)
    assert got.columns == ["item", "pos", *[str(i) for i in clean]]
    by_item = {r.item: r for r in got.collect()}
    assert sorted(by_item) == sorted(items)
    for case in clean:
        values = dict(zip(["IDnum", "age_in_months", *items], per_id[case][0]))
        for item in items:
            expected = values[item] if values[item] in (0, 1) else None
            assert by_item[item][str(case)] == expected
