"""Paper score sheets keyed into a wide table: one row per sheet, one column per item.

A sheet may be keyed more than once.  Exact copies count once; an id keyed
again with different values is a conflict, and its sheets are kept out of the
analysis (and can be quarantined) rather than guessed at.

All per-id decisions are made in one aggregation keyed by the id.  It combines
map-side, so an id keyed a huge number of times is reduced in every task
before the shuffle and cannot overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE
from streakscore.functions import name_at
from streakscore.functions.sqltext import ident
from streakscore.sources.catalog import ScaleItems
from streakscore.session import write_table


def item_columns(sheets: DataFrame, items: ScaleItems, id_col: str = "IDnum",
                 age_col: str = "age_in_months") -> list[str]:
    """The sheet's item columns in position order, checked against the catalogue.

    The columns other than the id and age must be exactly the scale's items
    (compared without regard to case).  Raises ``ValueError`` otherwise.
    """
    present = [c for c in sheets.columns if c not in (id_col, age_col)]
    by_upper = {c.upper(): c for c in present}
    missing = [i for i in items.items if i not in by_upper]
    extra = [c for c in present if c.upper() not in set(items.items)]
    if missing or extra or len(by_upper) != len(present):
        raise ValueError(
            f"item columns do not match scale {items.scale}: missing {missing}, extra {extra}")
    return [by_upper[i] for i in items.items]


def _same_sql(c: str, n: str) -> str:
    """SQL: all values of column ``c`` agree within a group of ``n`` rows,
    NULL equal to NULL (all missing, or none missing and min equal to max)."""
    return f"(count({c}) = 0 OR (count({c}) = {n} AND min({c}) = max({c})))"


def sheet_groups(sheets: DataFrame, items: ScaleItems, id_col: str = "IDnum",
                 age_col: str = "age_in_months") -> DataFrame:
    """One row per id: whether all its sheets are copies, and their values.

    Columns: ``case_id``, ``n_rows``, ``consistent`` (every column agrees across
    the id's rows, NULL equal to NULL), ``age_months`` and ``cells`` (the item
    cells as stored, in position order; meaningful when consistent).

    Per column the aggregation keeps a minimum, a maximum and a count, all
    fixed-width, so it runs as a map-side combined hash aggregation.
    """
    values = [ident(c) for c in [age_col] + item_columns(sheets, items, id_col, age_col)]
    consistent = " AND ".join(_same_sql(c, "count(1)") for c in values)
    cells = ", ".join(f"CAST(min({c}) AS INT)" for c in values[1:])
    return sheets.groupBy(F.col(id_col).cast("long").alias(CASE)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.expr(consistent).alias("consistent"),
        F.expr(f"CAST(min({values[0]}) AS DOUBLE)").alias(AGE),
        F.expr(f"array({cells})").alias("cells"))


def sheet_basis(sheets: DataFrame, items: ScaleItems, id_col: str = "IDnum",
                age_col: str = "age_in_months") -> DataFrame:
    """Wide analysis basis: one row per id whose sheets are all copies.

    Columns: ``case_id``, ``age_months``, ``cells`` (as stored) and
    ``responses`` (0 and 1 kept, other codes NULL), both in position order.
    """
    groups = sheet_groups(sheets, items, id_col, age_col).where("consistent")
    return groups.select(
        CASE, AGE, "cells",
        F.expr("transform(cells, c -> CASE WHEN c IN (0, 1) THEN c END)").alias("responses"))


def basis_long(basis: DataFrame, items: ScaleItems, with_raw: bool = False) -> DataFrame:
    """Unpivot the wide basis: one row per case and position, NULLs kept.

    Columns: ``case_id``, ``age_months``, ``item`` (catalogue name), ``pos``,
    ``response`` and, with ``with_raw``, ``raw_cell``.  The unpivot is a
    narrow ``posexplode``, so the basis' partitioning by case is kept.
    """
    src = F.arrays_zip(F.col("cells").alias("raw"), F.col("responses").alias("resp"))
    exploded = basis.select(CASE, AGE, F.posexplode(src).alias("p0", "cell"))
    pos = (F.col("p0") + 1).cast("int")
    out = [CASE, AGE, name_at(items.items, pos).alias("item"), pos.alias("pos")]
    if with_raw:
        out.append(F.col("cell.raw").alias("raw_cell"))
    out.append(F.col("cell.resp").alias("response"))
    return exploded.select(*out)


def conflicting_sheets(sheets: DataFrame, items: ScaleItems, id_col: str = "IDnum",
                       age_col: str = "age_in_months") -> DataFrame:
    """All stored rows of ids keyed with differing values, with a reason."""
    bad = (sheet_groups(sheets, items, id_col, age_col).where(~F.col("consistent"))
           .select(F.col(CASE).alias(id_col)))
    return (sheets.join(bad, id_col, "left_semi")
            .withColumn("reason", F.lit("id keyed with conflicting values")))


def load_paper_sheets(sheets: DataFrame, items: ScaleItems, out_folder: str,
                      id_col: str = "IDnum", age_col: str = "age_in_months") -> tuple[str, str]:
    """Validate keyed sheets and write them as long responses.

    Checks the item columns against the catalogue (raising on a mismatch),
    writes every row of a conflicting id to ``<out>/quarantine`` and writes
    the long table (``case_id, age_months, item, pos, raw_cell, response``;
    one row per item of every other sheet, blank sheets included) to
    ``<out>/responses``.  Returns the two paths.
    """
    item_columns(sheets, items, id_col, age_col)
    quarantine_path = f"{out_folder}/quarantine"
    responses_path = f"{out_folder}/responses"
    write_table(conflicting_sheets(sheets, items, id_col, age_col), quarantine_path)
    long = basis_long(sheet_basis(sheets, items, id_col, age_col), items, with_raw=True)
    write_table(long, responses_path)
    return responses_path, quarantine_path


def sheet_copies(sheets: DataFrame, items: ScaleItems, id_col: str = "IDnum",
                 age_col: str = "age_in_months") -> DataFrame:
    """Per id: stored rows, distinct rows, differing item columns, agreed age.

    Distinct rows are counted by first collapsing copies (a map-side combined
    aggregation over all columns), then aggregating by id.
    Columns: ``id``, ``n_rows``, ``n_distinct``, ``n_diff_items``, ``sheet_age``.
    """
    names = [age_col] + item_columns(sheets, items, id_col, age_col)
    row = F.expr("struct(" + ", ".join(ident(c) for c in names) + ")")
    distinct_rows = sheets.groupBy(F.col(id_col).alias("_id"), row.alias("_row")).agg(
        F.count(F.lit(1)).alias("copies"))
    fields = [f"_row.{ident(c)}" for c in names]
    n_diff = " + ".join(f"CASE WHEN {_same_sql(c, 'count(1)')} THEN 0 ELSE 1 END" for c in fields[1:])
    age = fields[0]
    return distinct_rows.groupBy(F.col("_id").cast("long").alias("id")).agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.expr(f"CAST({n_diff} AS INT)").alias("n_diff_items"),
        F.expr(f"CAST(CASE WHEN {_same_sql(age, 'count(1)')} THEN min({age}) END AS DOUBLE)")
        .alias("sheet_age"))


def duplicate_sheet_report(sheets: DataFrame, items: ScaleItems, id_col: str = "IDnum",
                           age_col: str = "age_in_months") -> DataFrame:
    """Ids keyed more than once, telling exact copies from conflicting entries."""
    return (sheet_copies(sheets, items, id_col, age_col).where(F.col("n_rows") > 1)
            .select(F.col("id").alias(id_col), "n_rows", "n_distinct",
                    (F.col("n_distinct") > 1).alias("conflict"), "n_diff_items"))


def merge_case_tables(examinees: DataFrame, sheets: DataFrame, items: ScaleItems,
                      id_col: str = "IDnum", age_col: str = "age_in_months") -> DataFrame:
    """Reconcile the examinee register with the sheets: every id found in either.

    A full outer join on the id; ``sheet_age`` is the sheets' age when all of
    an id's sheets agree on it (NULL equal to NULL).
    """
    register = examinees.select(F.col(CASE).cast("long").alias(CASE),
                                F.col(AGE).alias("register_age"), F.lit(True).alias("in_register"))
    copies = sheet_copies(sheets, items, id_col, age_col).select(
        F.col("id").alias(CASE), F.col("n_distinct").alias("n_sheets"), "sheet_age")
    merged = register.join(copies, CASE, "full")
    return merged.select(
        CASE, F.coalesce("in_register", F.lit(False)).alias("in_register"),
        F.coalesce("n_sheets", F.lit(0)).cast("long").alias("n_sheets"),
        "register_age", "sheet_age")


def rename_items(sheets: DataFrame, id_col: str = "IDnum", age_col: str = "age_in_months") -> DataFrame:
    """Rename item columns by position to i01, i02, ..., keeping id and age first.

    Names come from the column order, not from item numbers.
    """
    items = [c for c in sheets.columns if c not in (id_col, age_col)]
    width = max(2, len(str(len(items))))
    return sheets.select(id_col, age_col, *[F.col(c).alias(f"i{k + 1:0{width}d}")
                                           for k, c in enumerate(items)])


def row_total(sheets: DataFrame, id_col: str = "IDnum", age_col: str = "age_in_months") -> DataFrame:
    """Sum of the item cells of every stored row as stored; NULL if a cell is NULL."""
    from streakscore.functions import row_sum
    items = [c for c in sheets.columns if c not in (id_col, age_col)]
    return sheets.select(F.col(id_col).cast("long").alias(id_col), row_sum(items).alias("row_total"))


def project_columns(sheets: DataFrame, id_col: str = "IDnum", age_col: str = "age_in_months") -> DataFrame:
    """Distinct stored rows under standard names, with the count of filled cells."""
    items = [c for c in sheets.columns if c not in (id_col, age_col)]
    filled = F.expr(" + ".join(f"CAST({ident(c)} IS NOT NULL AS INT)" for c in items))
    return sheets.dropDuplicates().select(
        F.col(id_col).cast("long").alias(CASE), F.col(age_col).cast("double").alias(AGE),
        filled.cast("int").alias("n_scored"), F.lit(len(items)).cast("int").alias("n_items"))
