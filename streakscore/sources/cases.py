"""Answers of every case on every scale, one row each, from all the ways responses arrive.

Sources, in order of preference: keyed paper sheets, uploaded sheet files, tablet answers.  Each source gives at most one
row per case and scale, with the answers as an array in position order (NULL where no score exists).  So choosing a
source, attaching the register and all per-case measures handle one row a case, not one an item.

With ``partitions``, rows are dealt to that many tasks before they are grouped.  Otherwise adaptive execution sets the number
by the shuffled bytes, and sheets compress so well that one task would get millions of them.
An id keyed very often makes a long task, not a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, RESPONSE
from streakscore.sources import paper, tablet, uploads
from streakscore.sources.catalog import Catalog

SOURCES = ("paper_keyed", "paper_upload", "tablet")
COLUMNS = (CASE, "scale", "source", AGE, "responses")


def keyed_answers(sheets: DataFrame, catalog: Catalog, scale: str, partitions: int | None = None) -> DataFrame:
    """Answers on the keyed sheets of ``scale``: copies once, ids keyed with conflicting values left out."""
    if partitions:
        sheets = sheets.withColumn("IDnum", F.col("IDnum").cast("long")).repartition(partitions, "IDnum")
    basis = paper.sheet_basis(sheets, catalog.scale(scale))
    return basis.select(CASE, F.lit(scale).alias("scale"), F.lit(SOURCES[0]).alias("source"), AGE, "responses")


def _line_groups(upload_lines: DataFrame, catalog: Catalog, partitions: int | None = None) -> DataFrame:
    if partitions:
        upload_lines = upload_lines.repartition(partitions, "upload_id", "line_no")
    lines = uploads.good_lines(uploads.classify_lines(uploads.unique_lines(upload_lines), catalog))
    sheet = F.struct(AGE, "responses")
    return tablet.by_case(lines, partitions).groupBy(CASE, "scale").agg(
        F.min(sheet).alias("sheet"), F.max(sheet).alias("_last"), F.count(F.lit(1)).alias("n_lines"))


def uploaded_answers(upload_lines: DataFrame, catalog: Catalog, partitions: int | None = None) -> DataFrame:
    """Answers on uploaded sheets: lines equal in age and answers once, cases with different lines left out."""
    same = _line_groups(upload_lines, catalog, partitions).where(F.col("sheet").eqNullSafe(F.col("_last")))
    return same.select(CASE, "scale", F.lit(SOURCES[1]).alias("source"), f"sheet.{AGE}", "sheet.responses")


def conflicting_uploads(upload_lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Cases left out of ``uploaded_answers`` since their lines differ in age or answers: case, scale, number of lines."""
    groups = _line_groups(upload_lines, catalog)
    return groups.where(~F.col("sheet").eqNullSafe(F.col("_last"))).select(CASE, "scale", "n_lines")


def tablet_answers(events: DataFrame, catalog: Catalog, partitions: int | None = None) -> DataFrame:
    """Current tablet answers, NULL at positions whose answer never arrived."""
    current = tablet.current_responses(tablet.by_case(tablet.known_events(events, catalog), partitions))
    per_scale = current.groupBy(CASE, "scale").agg(
        F.max("n_items").alias("n"), F.map_from_entries(F.collect_list(F.struct("pos", RESPONSE))).alias("at"))
    return per_scale.select(
        CASE, "scale", F.lit(SOURCES[2]).alias("source"), F.lit(None).cast("double").alias(AGE),
        F.expr("transform(sequence(1, n), p -> try_element_at(at, p))").alias("responses"))


def preferred(answers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per case and scale (and ``by``), from the first of SOURCES that has the case."""
    order = F.array_position(F.array(*[F.lit(s) for s in SOURCES]), F.col("source"))
    best = F.min(F.struct(order, "source", AGE, "responses")).alias("best")
    return answers.where(F.col(CASE).isNotNull()).groupBy(CASE, "scale", *by).agg(best).select(
        CASE, "scale", *by, "best.source", f"best.{AGE}", "best.responses")


def with_register(answers: DataFrame, examinees: DataFrame) -> DataFrame:
    """Adds ``site_code``, and takes the register's age where it has one."""
    register = examinees.select(CASE, F.col(AGE).alias("_age"), "site_code")
    return answers.join(register, CASE, "left").withColumn(AGE, F.coalesce("_age", AGE)).drop("_age")
