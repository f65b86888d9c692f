"""All-scale reports: the unified table's shape and per-item pass rates."""

from __future__ import annotations

import os
from collections import defaultdict

from streakscore.plans import scale_reports
from streakscore.plans.inputs import catalog, table
from streakscore.sources import cases, tablet


def test_unified_table_is_one_full_grid_per_case_and_scale(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = scale_reports.unify_responses(spark, folder).collect()
    cells = defaultdict(list)
    sources = defaultdict(set)
    sizes = {}
    for r in rows:
        cells[(r.case_id, r.scale)].append(r.pos)
        sources[(r.case_id, r.scale)].add(r.source)
        sizes[(r.case_id, r.scale)] = r.n_items
    assert cells
    for key, positions in cells.items():
        assert sorted(positions) == list(range(1, sizes[key] + 1)), key
        assert len(sources[key]) == 1, key


def test_item_pass_rates_by_scale_match_a_direct_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    unified = scale_reports.unify_responses(spark, folder).collect()
    answered, correct = defaultdict(int), defaultdict(int)
    keys = set()
    for r in unified:
        key = (r.scale, "tablet" if r.source == "tablet" else "paper", r.item, r.pos)
        keys.add(key)
        if r.response is not None:
            answered[key] += 1
            correct[key] += r.response == 1
    got = {(r.scale, r.mode, r.item, r.pos): r
           for r in scale_reports.item_pass_rates_by_scale(spark, folder).collect()}
    assert set(got) == keys
    pct = {}
    for key in keys:
        row = got[key]
        assert (row.n, row.n_correct) == (answered[key], correct[key])
        pct[key] = None if answered[key] == 0 else round(100.0 * correct[key] / answered[key], 4)
        assert row.pct_correct == pct[key]
    for (scale, mode, item, pos), row in got.items():
        following = [k for k in keys if k[0] == scale and k[1] == mode and k[3] == pos + 1]
        if not following or pct[following[0]] is None or pct[(scale, mode, item, pos)] is None:
            assert row.harder_than_next is None
        else:
            assert row.harder_than_next == (pct[(scale, mode, item, pos)] < pct[following[0]])


def _span_by_hand(cells: list, s, x, y):
    n = len(cells)
    if s is None:
        return None, None, None
    lo = max((p for p in range(1, s + 1)
              if p + x <= n and all(cells[q - 1] == 1 for q in range(p, p + x + 1))), default=1)
    hi = min((p for p in range(s, n + 1)
              if p - y >= 1 and all(cells[q - 1] == 0 for q in range(p - y, p + 1))), default=n)
    return lo, hi, n - (hi - lo + 1)


def test_administered_span_by_scale_matches_the_rules_by_hand(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    grid = defaultdict(dict)
    for r in scale_reports.unify_responses(spark, folder).collect():
        grid[(r.case_id, r.scale)][r.pos] = r.response
    spans = scale_reports.administered_span_by_scale(spark, folder).collect()
    assert {(r.case_id, r.scale) for r in spans} == set(grid)
    chosen = {r.scale: (r.x, r.y) for r in scale_reports.rule_lengths_by_scale(spark, folder).collect()}
    for r in spans:
        if r.scale in chosen:
            assert (r.x, r.y) == chosen[r.scale]
        cells = [grid[(r.case_id, r.scale)][p] for p in range(1, len(grid[(r.case_id, r.scale)]) + 1)]
        assert r.n_items == len(cells)
        assert (r.lo, r.hi, r.n_skipped) == _span_by_hand(cells, r.start_pos, r.x, r.y), r


def test_reversal_coverage_by_scale_matches_a_direct_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    grid = defaultdict(dict)
    for r in scale_reports.unify_responses(spark, folder).collect():
        grid[(r.case_id, r.scale)][r.pos] = r.response
    need, caught, bands = defaultdict(int), defaultdict(int), defaultdict(bool)
    for r in scale_reports.administered_span_by_scale(spark, folder).collect():
        band = (r.scale, r.stratum)
        bands[band] |= r.start_pos is not None
        if r.start_pos is None:
            continue
        cells = grid[(r.case_id, r.scale)]
        below = any(v == 0 for p, v in cells.items() if p < r.start_pos)
        near = any(v == 0 for p, v in cells.items() if r.start_pos <= p <= r.start_pos + r.x)
        need[band] += below
        caught[band] += below and near
    got = {(r.scale, r.stratum): r for r in scale_reports.reversal_coverage_by_scale(spark, folder).collect()}
    assert set(got) == set(bands)
    for band, has_start in bands.items():
        row = got[band]
        if not has_start:
            assert (row.n_need, row.n_caught, row.pct) == (None, None, None)
            continue
        assert (row.n_need, row.n_caught) == (need[band], caught[band])
        expected = None if need[band] == 0 else round(100.0 * caught[band] / need[band], 4)
        assert row.pct == expected


def _band(age):
    if age is None:
        return None
    for label, lo, hi in (("0-0 to 1-11", None, 23), ("2-0 to 3-11", 24, 47),
                          ("4-0 to 5-11", 48, 71), ("6-0+", 72, 258)):
        if (lo is None or age >= lo) and age <= hi:
            return label
    return None


def _totals_by_hand(cells: list, x: int = 4, y: int = 4):
    """Raw and rescored totals; runs skip missing cells."""
    basal = ceiling = None
    value, length = None, 0
    for p, v in enumerate(cells, start=1):
        if v is None:
            continue
        value, length = (v, length + 1) if v == value else (v, 1)
        if v == 1 and length >= x + 1:
            basal = p
        if v == 0 and length == y + 1 and ceiling is None:
            ceiling = p
    rescored = [0 if ceiling is not None and p > ceiling else
                1 if basal is not None and p < basal else v
                for p, v in enumerate(cells, start=1)]

    def total(values):
        return None if any(v is None for v in values) else sum(values)
    return total(cells), total(rescored)


def test_score_agreement_by_scale_matches_a_direct_computation(spark, data_root):
    import math

    import pytest

    folder = os.path.join(data_root, "sf0.001")
    grid, ages = defaultdict(dict), {}
    for r in scale_reports.unify_responses(spark, folder).collect():
        grid[(r.case_id, r.scale)][r.pos] = r.response
        ages[(r.case_id, r.scale)] = r.age_months
    groups = defaultdict(list)
    for key, cells in grid.items():
        raw, rescored = _totals_by_hand([cells[p] for p in range(1, len(cells) + 1)])
        groups[(key[1], _band(ages[key]))].append((raw, rescored))
    got = {(r.scale, r.stratum): r for r in scale_reports.score_agreement_by_scale(spark, folder).collect()}
    assert set(got) == set(groups)
    for group, pairs in groups.items():
        row = got[group]
        complete = [(a, b) for a, b in pairs if a is not None and b is not None]
        assert (row.n_cases, row.n_complete) == (len(pairs), len(complete))
        if not complete:
            assert row.mean_diff is None and row.r is None
            continue
        assert row.mean_diff == pytest.approx(sum(a - b for a, b in complete) / len(complete), abs=1e-3)
        n = len(complete)
        ma, mb = sum(a for a, _ in complete) / n, sum(b for _, b in complete) / n
        sa = sum((a - ma) ** 2 for a, _ in complete)
        sb = sum((b - mb) ** 2 for _, b in complete)
        if n < 2 or sa == 0 or sb == 0:
            assert row.r is None
        else:
            r = sum((a - ma) * (b - mb) for a, b in complete) / math.sqrt(sa * sb)
            assert row.r == pytest.approx(r, abs=1e-3)


def _recovery_and_gap(cells: list):
    """First run of 1s after a miss (rise count as the rules define it) and the
    items between the two highest 1s."""
    rises, unknown, recovery, prev = 0, False, 0, 1
    for v in cells:
        rise = None if (v is None and prev in (0, None)) or (v == 1 and prev is None) \
            else (v == 1 and prev == 0)
        unknown = unknown or rise is None
        rises += rise is True
        recovery += v == 1 and rises == 1 and not unknown
        prev = v
    hits = [p for p, v in enumerate(cells, start=1) if v == 1]
    gap = hits[-1] - hits[-2] - 1 if len(hits) >= 2 else None
    return recovery or None, gap


def _smallest_covering(values: list, pct: int):
    values = sorted(v for v in values if v is not None)
    for i, v in enumerate(values, start=1):
        if (i == len(values) or values[i] != v) and i * 100 >= pct * len(values):
            return v
    return None


def _start_by_hand(cells: list, x):
    if x is None:
        return None
    end, value, length = None, None, 0
    for p, v in enumerate(cells, start=1):
        if v is None:
            continue
        value, length = (v, length + 1) if v == value else (v, 1)
        if v == 1 and length >= x:
            end = p
    return None if end is None or end - x == 0 else end - x


def test_rule_lengths_by_scale_match_a_direct_computation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    grid, ages = defaultdict(dict), {}
    for r in scale_reports.unify_responses(spark, folder).collect():
        grid[(r.case_id, r.scale)][r.pos] = r.response
        ages[(r.case_id, r.scale)] = r.age_months
    cells = {k: [v[p] for p in range(1, len(v) + 1)] for k, v in grid.items()}
    measures = defaultdict(lambda: ([], []))
    for (case, scale), seq in cells.items():
        recovery, gap = _recovery_and_gap(seq)
        measures[scale][0].append(recovery)
        measures[scale][1].append(gap)
    lengths = {s: (_smallest_covering(m[0], 90), _smallest_covering(m[1], 90)) for s, m in measures.items()}
    starts = defaultdict(list)
    for (case, scale), seq in cells.items():
        starts[(scale, _band(ages[(case, scale)]))].append(_start_by_hand(seq, lengths[scale][0]))
    expected = {}
    for (scale, band), values in starts.items():
        s = _smallest_covering(values, 10)
        if s is not None:
            x, y = lengths[scale]
            expected[(scale, band)] = (x, y, x + 1, y + 1, s, f"i{s:02d}")
    got = {(r.scale, r.stratum): (r.x, r.y, r.start_rule, r.stop_rule, r.start_pos, r.start_item)
           for r in scale_reports.rule_lengths_by_scale(spark, folder).collect()}
    assert len(expected) >= 5
    assert got == expected


def test_more_events_make_more_tasks_not_larger_ones(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    events = table(spark, folder, "item_responses").count()
    monkeypatch.setattr(tablet, "ROWS_A_TASK", events // 20)
    answers = scale_reports.source_answers(spark, folder, catalog(spark, folder))
    assert answers.rdd.getNumPartitions() >= 20


def test_sheets_are_dealt_to_as_many_tasks_as_asked(spark, data_root):
    """Sheets compress well, so adaptive execution alone would put all of them into one task."""
    folder = os.path.join(data_root, "sf0.001")
    cat, sheets, lines = catalog(spark, folder), table(spark, folder, "phy_scored_items"), table(spark, folder, "sheet_uploads")
    rows = lambda df: sorted(df.collect(), key=str)
    for dealt, plain in ((cases.keyed_answers(sheets, cat, "PHY", 20), cases.keyed_answers(sheets, cat, "PHY")),
                         (cases.uploaded_answers(lines, cat, 20), cases.uploaded_answers(lines, cat))):
        assert dealt.rdd.getNumPartitions() == 20
        assert rows(dealt) == rows(plain)


def test_sheets_count_towards_the_number_of_tasks(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    events, sheets = (table(spark, folder, name) for name in ("item_responses", "phy_scored_items"))
    monkeypatch.setattr(tablet, "ROWS_A_TASK", 1)
    assert tablet.case_partitions(events.limit(2), sheets) == 2 + sheets.count()
