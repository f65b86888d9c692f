"""Odd upload cells, feeds stored as several files, replaced catalogues, CSV sheets and changed settings."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from streakscore.config import AnalysisConfig, RuleLengths
from streakscore.plans import paper_reports, upload_reports
from streakscore.sources.catalog import ScaleItems
from streakscore.sources.scored_csv import read_scored_items_csv
from streakscore.streaming import tablet_stream

CATALOG = "scale string, item string, pos int, n_items int, max_score int"


@pytest.fixture
def uploads(spark, tmp_path):
    """One made-up file of a two-item scale."""
    spark.createDataFrame([("COG", "COG01", 1, 2, 1), ("COG", "COG02", 2, 2, 1)], CATALOG).write.parquet(f"{tmp_path}/item_catalog.parquet")
    lines = ["IDnum,age_in_months,COG01,COG02\r", "1,60,1d,1.0\r\r", "2,60,99999999999,0x1p0", "12345678901234567890,60,1,0", "", "# page", "3,1e400,1,.0\r"]
    rows = [("COG/MW-001/2022-01/sheet-0000001.csv", i + 1, line) for i, line in enumerate(lines)]
    rows += [("COG/MW-001/2022-01/sheet-0000002.csv", i + 1, line) for i, line in enumerate(["# first", "IDnum,age_in_months,COG01,COG02\r\r"])]
    table = spark.createDataFrame(rows, "upload_id string, line_no int, line string")
    table.withColumn("uploaded_at", F.lit("2022-01-02").cast("timestamp")).write.parquet(f"{tmp_path}/sheet_uploads.parquet")
    return str(tmp_path)


def test_odd_cells(spark, uploads):
    answers = {(r.case_id, r.pos): r.response for r in upload_reports.parse_sheet_uploads(spark, uploads).collect()}
    assert answers == {(1, 1): None, (1, 2): None, (2, 1): None, (2, 2): None, (3, 1): 1, (3, 2): 0}
    wide = {r.line_no: (r.IDnum, r.scores) for r in upload_reports.read_responses_csv(spark, uploads).where("upload_id like '%1.csv'").collect()}
    assert wide[3] == (2, [None, None]) and wide[4] == (None, [1, 0])
    audit = {r.upload_id[-5]: (r.n_skipped, r.header_ok, r.n_bad, r.n_good) for r in upload_reports.sheet_upload_audit(spark, uploads).collect()}
    assert audit == {"1": (2, True, 0, 4), "2": (1, False, 1, 0)}


def test_feed_of_several_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("item_catalog", "examinees"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{source}/item_responses.parquet").repartition(4).write.parquet(f"{tmp_path}/item_responses.parquet")
    for query in (tablet_stream.tablet_response_stream, tablet_stream.streaming_score_agreement):
        one, several = query(spark, source), query(spark, str(tmp_path))
        assert one.count() > 0 and one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()


def test_csv_sheets(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    shutil.copy(f"{source}/item_catalog.parquet", tmp_path)
    sheets = spark.read.parquet(f"{source}/phy_scored_items.parquet")
    sheets.write.options(header=True, nullValue="NA").csv(f"{tmp_path}/phy_scored_items.csv")
    assert paper_reports.score_agreement(spark, str(tmp_path)).collect() == paper_reports.score_agreement(spark, source).collect()
    for number, wrong in enumerate((sheets.withColumnRenamed("PHY06", "PHY99"), sheets.withColumn("PHY06", F.lit("o")))):
        folder = tmp_path / str(number)
        folder.mkdir()
        shutil.copy(f"{source}/item_catalog.parquet", folder)
        wrong.write.options(header=True, nullValue="NA").csv(f"{folder}/phy_scored_items.csv")
        with pytest.raises(Exception, match="(?i)header|malformed"):
            paper_reports.score_agreement(spark, str(folder)).collect()


def test_run_length_setting(spark, tmp_path):
    """Three items right, one wrong, two right: a run of 2 ends at item 6, one of 3 at item 3."""
    items = [f"PHY0{i}" for i in range(1, 7)]
    spark.createDataFrame([("PHY", x, i + 1, 6, 1) for i, x in enumerate(items)], CATALOG).write.parquet(f"{tmp_path}/item_catalog.parquet")
    columns = "IDnum long, age_in_months double, " + ", ".join(f"{x} int" for x in items)
    spark.createDataFrame([(1, 50.0, 1, 1, 1, 0, 1, 1)], columns).write.parquet(f"{tmp_path}/phy_scored_items.parquet")
    start = lambda x: paper_reports.start_items(spark, str(tmp_path), AnalysisConfig(rules=RuleLengths(x=x, y=4))).first().start_pos
    assert (start(2), start(1), start(4)) == (4, 5, None)


@pytest.mark.parametrize(("header", "line"), [
    ("idnum,AGE_IN_MONTHS,P1,P2", "1,30,1,0"), ("IDnum,age_in_months,P1,p2", "1,30,1,0"), ("IDnum,age_in_months,P2,P1", "1,30,1,0"),
    ("IDnum,age_in_months,P1,P2", "1,NaN,1,0"), ("IDnum,age_in_months,P1,P2", "1,Inf,1,0"), ("IDnum,age_in_months,P1,P2", "1,12d,1,0"),
    ("IDnum,age_in_months,P1,P2", "1,30,1,x")])
def test_csv_that_stops_the_job(spark, tmp_path, header, line):
    """Headers and cells made up for the test; only the id is used, so nothing else would have to be read."""
    (tmp_path / "sheets.csv").write_text(f"{header}\n{line}\n")
    items = ScaleItems("P", ("P1", "P2"))
    with pytest.raises(Exception, match="header|not a number|MALFORMED|FAILED_READ|CSV"):
        read_scored_items_csv(spark, str(tmp_path), items).select("IDnum").collect()
    (tmp_path / "sheets.csv").write_text("IDnum,age_in_months,P1,P2\n1,NA,,9\n2,23.5,NA,0\n")
    rows = read_scored_items_csv(spark, str(tmp_path), items).collect()
    assert sorted(map(tuple, rows)) == [(1, None, None, 9), (2, 23.5, None, 0)]
