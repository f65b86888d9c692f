"""Tablet feed and uploaded sheet files on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from streakscore.sources import answer_table, tablet, uploads
from streakscore.sources.catalog import load_catalog

UTC = dt.timezone.utc


def _catalog(spark):
    rows = [("AAA", f"AAA{p:02d}", p, 3, 1) for p in (1, 2, 3)] + \
           [("BBB", f"BBB{p:02d}", p, 2, 1) for p in (1, 2)]
    return load_catalog(spark.createDataFrame(rows, "scale string, item string, pos int, n_items int, max_score int"))


def _t(day: int, hour: int = 0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def test_current_answers_collapse_resends_and_apply_corrections(spark):
    cat = _catalog(spark)
    # Made-up feed: a re-send, a later correction, a tie on recorded_at, an
    # unknown code and codes with stray case and blanks.
    events = spark.createDataFrame([
        (1, 7, "aaa ", " aaa01", 1, "S", "D", _t(1), _t(2)),
        (1, 7, "AAA", "AAA01", 1, "S", "D", _t(1), _t(5)),       # re-send, later arrival
        (2, 7, "AAA", "AAA01", 0, "S", "D", _t(3), _t(4)),       # correction, recorded later
        (3, 7, "AAA", "AAA02", 1, "S", "D", _t(1), _t(1)),
        (4, 7, "AAA", "AAA02", None, "S", "D", _t(1), _t(1)),    # same recorded_at, larger id wins
        (5, 7, "AAA", "AAA99", 1, "S", "D", _t(1), _t(1)),       # unknown item
    ], "response_id long, case_id long, scale string, item string, response int, site_code string, "
       "device_id string, recorded_at timestamp, received_at timestamp")
    cur = {r.item: r for r in tablet.current_answers(tablet.known_events(events, cat)).collect()}
    assert set(cur) == {"AAA01", "AAA02"}
    assert (cur["AAA01"].response, cur["AAA01"].response_id, cur["AAA01"].n_events) == (0, 2, 2)
    assert (cur["AAA02"].response, cur["AAA02"].response_id) == (None, 4)
    assert tablet.unknown_events(events, cat).count() == 1
    # The grid adds the missing third position of the scale with a NULL answer.
    seq = tablet.case_sequences(tablet.current_answers(tablet.known_events(events, cat)), cat)
    assert sorted((r.pos, r.item, r.response) for r in seq.collect()) == [
        (1, "AAA01", 0), (2, "AAA02", None), (3, "AAA03", None)]


def test_state_fold_is_order_free(spark):
    cat = _catalog(spark)
    schema = ("response_id long, case_id long, scale string, item string, response int, "
              "site_code string, device_id string, recorded_at timestamp, received_at timestamp")
    a = spark.createDataFrame([(1, 7, "AAA", "AAA01", 1, "S", "D", _t(1), _t(9)),
                               (2, 7, "AAA", "AAA01", 0, "S", "D", _t(3), _t(4))], schema)
    b = spark.createDataFrame([(1, 7, "AAA", "AAA01", 1, "S", "D", _t(1), _t(2)),
                               (3, 7, "AAA", "AAA01", 1, "S", "D", _t(2), _t(3))], schema)
    both = tablet.current_from_state(tablet.answer_state(tablet.known_events(a.unionByName(b), cat)))
    folded = tablet.current_from_state(tablet.merge_states(
        tablet.answer_state(tablet.known_events(b, cat)), tablet.answer_state(tablet.known_events(a, cat))))
    assert sorted(both.collect()) == sorted(folded.collect())
    row = both.first()
    assert (row.response_id, row.n_events) == (2, 3)


def test_upload_lines(spark):
    cat = _catalog(spark)
    bom = "﻿"
    # Made-up upload lines covering the quirks of keyed-in files.
    lines = [
        ("aaa/S1/2024-01/sheet-1.csv", 1, bom + "IDnum,age_in_months,AAA01,AAA02,AAA03\r"),
        ("aaa/S1/2024-01/sheet-1.csv", 2, '"101",60.0, 1,1.0,o\r'),
        ("aaa/S1/2024-01/sheet-1.csv", 3, ""),
        ("aaa/S1/2024-01/sheet-1.csv", 4, "# page 2"),
        ("aaa/S1/2024-01/sheet-1.csv", 5, "102,NA,0,9"),
        ("aaa/S1/2024-01/sheet-1.csv", 6, "x103,12,0,0,0"),
        ("aaa/S1/2024-01/sheet-1.csv", 2, '"101",60.0, 1,1.0,o\r'),   # copy of line 2
        ("bbb/S1/2024-01/sheet-2.csv", 1, "IDnum,age_in_months,BBB02,BBB01"),
        ("bbb/S1/2024-01/sheet-2.csv", 2, "104,30,1,1"),
    ]
    df = spark.createDataFrame([(u, n, l, _t(1)) for u, n, l in lines],
                               "upload_id string, line_no int, line string, uploaded_at timestamp")
    classified = uploads.classify_lines(uploads.unique_lines(df), cat)
    audit = {r.upload_id: r for r in uploads.audit(classified).collect()}
    a = audit["aaa/S1/2024-01/sheet-1.csv"]
    assert (a.copies, a.n_lines, a.n_skipped, a.header_ok, a.n_bad, a.n_good) == (2, 6, 2, True, 2, 1)
    b = audit["bbb/S1/2024-01/sheet-2.csv"]
    assert (b.header_ok, b.n_good) == (False, 1)
    long = sorted((r.case_id, r.age_months, r.item, r.pos, r.response)
                  for r in uploads.long_responses(classified, cat).collect())
    assert long == [(101, 60.0, "AAA01", 1, 1), (101, 60.0, "AAA02", 2, 1), (101, 60.0, "AAA03", 3, None)]
    wide = {r.line_no: r for r in uploads.wide_rows(classified).collect()}
    assert (wide[5].IDnum, wide[5].age_in_months, wide[5].scores, wide[5].n_cells) == (102, None, [0, 9], 4)
    assert wide[6].IDnum is None
    rejected = {(r.upload_id[:3], r.line_no) for r in uploads.rejected_lines(classified).collect()}
    assert rejected == {("aaa", 5), ("aaa", 6), ("bbb", 1), ("bbb", 2)}


def _files(path):
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_many_events_of_one_answer_stay_small_rows(spark, tmp_path):
    """100,000 made-up corrections of one answer."""
    path, cat = str(tmp_path / "answers"), _catalog(spark)
    item = cat.scales["AAA"].items[0]
    events = spark.range(100_000).selectExpr(
        "id as response_id", "7L as case_id", "'AAA' as scale", f"'{item}' as item", "cast(id % 2 as int) as response", "'S1' as site_code",
        "'T1' as device_id", "timestamp_seconds(1700000000 + id % 1000) as recorded_at", "timestamp_seconds(1700009999) as received_at")
    answer_table.upsert(events, cat, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 100_000
    assert "array" not in stored.schema.simpleString()
    row = answer_table.current_answers(spark, path).first()
    assert (row.n_events, row.response_id, row.response) == (100_000, 99_999, 1)


def test_new_answers_are_shuffled_once(spark, tmp_path, monkeypatch):
    plans, write = {}, answer_table.write_table

    def noted(df, path, *rest):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *rest)

    monkeypatch.setattr(answer_table, "write_table", noted)
    events = spark.createDataFrame(
        [(1, 7, "AAA", "AAA01", 1, "S", "D", _t(1), _t(1))],
        "response_id long, case_id long, scale string, item string, response int, site_code string, "
        "device_id string, recorded_at timestamp, received_at timestamp")
    path = str(tmp_path / "answers")
    answer_table.upsert(events, _catalog(spark), path)
    plan = plans[f"{path}/version=1"]
    assert plan.count("Exchange hashpartitioning(bucket") == 1
    assert plan.count("Exchange ") == 2 and plan.count("BroadcastExchange ") == 1


def test_table_without_answers(spark, tmp_path):
    path = str(tmp_path / "answers")
    with pytest.raises(ValueError, match="no feed"):
        answer_table.current_answers(spark, path)
    unknown = spark.createDataFrame(
        [(1, 7, "AAA", "AAA99", 1, "S", "D", _t(1), _t(1))],
        "response_id long, case_id long, scale string, item string, response int, site_code string, "
        "device_id string, recorded_at timestamp, received_at timestamp")
    assert answer_table.upsert(unknown, _catalog(spark), path) == []
    assert answer_table.current_answers(spark, path).count() == 0
