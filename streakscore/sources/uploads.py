"""Uploaded sheet files stored one row per text line.

Each file (``upload_id`` = ``scale/site/yyyy-mm/sheet-NNNNNNN.csv``) starts with
a header ``IDnum,age_in_months,<items of the scale in order>`` and holds one
sheet per further line.  Files may be uploaded twice (identical rows), lines
may end in a carriage return, headers may carry a byte-order mark or be lower
case, and there are blank lines, ``#`` comment lines, lines with the wrong
number of cells, quoted ids and stray cell codes.

Plan shape.  Copies are collapsed by (file, line) in one map-side combined
aggregation, which is keyed by the line number too, so one very large file
is still spread over many tasks.  The header of each file is one row; it is
joined back to the file's lines by ``upload_id``, and adaptive execution
turns that join into a broadcast when the header table is small, or splits
a skewed file's partition when it is not.  Cells are split and checked with
built-in string functions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, ITEM, POS, RESPONSE
from streakscore.sources.catalog import Catalog
from streakscore.sources.tablet import item_names

# A byte-order mark that some editors put before the header.
BOM = "\ufeff"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _unquote(cell: Column) -> Column:
    return F.regexp_replace(cell, r'^"(.*)"$', "$1")


def read_number(cell: Column) -> Column:
    """A trimmed cell read as a finite decimal number; NULL for ``NA``, empty or text."""
    text = F.trim(cell)
    x = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def read_integer(cell: Column) -> Column:
    """A trimmed cell read as an integer (``1.0`` reads as 1); else NULL."""
    x = read_number(cell)
    return F.when(x == F.floor(x), x.try_cast("long"))


def read_binary(cell: Column) -> Column:
    """A trimmed cell reading as the number 0 or 1; any other value NULL."""
    x = read_number(cell)
    return F.when(x.isin(0.0, 1.0), x.cast("int"))


def _without_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _is_skipped(line: Column) -> Column:
    return (F.trim(line) == "") | line.startswith("#")


def _id_fits() -> Column:
    return _unquote(F.get("cells", 0)).try_cast("long").isNotNull()


def unique_lines(uploads: DataFrame) -> DataFrame:
    """One row per (file, line): copies collapsed, one trailing CR removed.

    Adds ``copies`` (times the line was stored) and ``scale`` (the path's
    first segment, upper-cased).
    """
    # Copies are identical rows, so the line is part of the key; the only
    # aggregate is a count, which keeps this a hash aggregation.
    lines = uploads.groupBy("upload_id", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))
    return lines.select(
        "upload_id", F.col("line_no").cast("int").alias("line_no"),
        _without_return(F.col("line")).alias("line"), "copies",
        F.upper(F.split("upload_id", "/").getItem(0)).alias("scale"))


def expected_headers(catalog: Catalog, spark) -> DataFrame:
    """Per scale: the lower-cased header a file must have, and the item count."""
    rows = [(s.scale, ",".join(["idnum", "age_in_months", *[i.lower() for i in s.items]]), s.n)
            for s in catalog.scales.values()]
    return spark.createDataFrame(rows, "scale string, header string, n_items int")


def classify_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Attach each file's header check to its lines and classify every line.

    Adds ``header_ok``, ``n_items``, ``cells`` (the line split on commas),
    ``n_cells`` and ``kind``: ``header`` (line 1), ``skipped`` (blank or ``#``),
    ``bad`` (wrong cell count or an id that is not a decimal integer) or
    ``good``.
    """
    expected = expected_headers(catalog, lines.sparkSession)
    heads = lines.where(F.col("line_no") == 1).select(
        "upload_id", F.lower(F.regexp_replace("line", f"^{BOM}", "")).alias("_head"))
    df = (lines.join(heads, "upload_id", "left")
          .join(expected, "scale", "left"))
    header_ok = F.coalesce(F.col("_head") == F.col("header"), F.lit(False))
    cells = F.split("line", ",", -1)
    first_cell = _unquote(F.get(cells, 0))
    line = F.col("line")
    skipped = _is_skipped(line)
    bad = (F.size(cells) != F.col("n_items") + 2) | ~F.coalesce(first_cell.rlike(INTEGER), F.lit(False))
    kind = (F.when(F.col("line_no") == 1, F.lit("header")).when(skipped, F.lit("skipped"))
            .when(F.coalesce(bad, F.lit(True)), F.lit("bad")).otherwise(F.lit("good")))
    return df.select("upload_id", "line_no", "line", "copies", "scale", "n_items",
                     header_ok.alias("header_ok"), cells.alias("cells"),
                     F.size(cells).alias("n_cells"), kind.alias("kind"))


def good_lines(classified: DataFrame) -> DataFrame:
    """Good lines of files with a good header: id, age and the 0/1 responses.

    ``responses`` holds one value per item in position order (other codes
    NULL); ``signature`` is the responses as text, equal for equal lines.
    """
    good = classified.where(F.col("header_ok") & (F.col("kind") == "good") & _id_fits())
    responses = F.transform(F.slice("cells", 3, F.col("n_items")), read_binary)
    return good.select(
        "upload_id", "line_no", "scale", "n_items",
        _unquote(F.get("cells", 0)).try_cast("long").alias(CASE),
        read_number(F.get("cells", 1)).alias(AGE), responses.alias("responses"),
        F.to_json(responses).alias("signature"))


def explode_lines(lines: DataFrame, catalog: Catalog, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of each line from ``good_lines`` (narrow, no shuffle)."""
    names = item_names(catalog)[F.col("scale")]
    exploded = lines.select(
        "upload_id", "line_no", CASE, "scale", AGE, *keep,
        F.posexplode(F.arrays_zip(F.col("responses").alias("r"), names.alias("name"))).alias("p0", "c"))
    return exploded.select(
        "upload_id", "line_no", CASE, "scale", AGE, *keep, F.col("c.name").alias(ITEM),
        (F.col("p0") + 1).cast("int").alias(POS), F.col("c.r").cast("int").alias(RESPONSE))


def long_responses(classified: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per item of every good line of a file with a good header."""
    return explode_lines(good_lines(classified), catalog)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines kept out of the long table, with a reason.

    Every line of a file whose header does not fit is quarantined with the
    file; in other files, lines with the wrong cell count or a bad id are.
    Blank and comment lines are skipped, not quarantined.
    """
    bad_file = ~F.col("header_ok")
    reason = (F.when(bad_file, F.lit("file header does not match the scale's items"))
              .when(F.col("kind") == "bad", F.lit("wrong cell count or id not an integer"))
              .when((F.col("kind") == "good") & ~_id_fits(), F.lit("id too large")))
    return (classified.where(reason.isNotNull())
            .select("upload_id", "line_no", "line", reason.alias("reason")))


def wide_rows(lines: DataFrame) -> DataFrame:
    """Typed wide rows: one per data line (not the header, blank or ``#`` lines)."""
    cells = F.split("line", ",", -1)
    data = lines.where((F.col("line_no") != 1) & ~_is_skipped(F.col("line"))).select(
        "upload_id", "line_no", cells.alias("cells"), F.size(cells).alias("n_cells"))
    first = _unquote(F.get("cells", 0))
    idnum = F.when(first.rlike(INTEGER), first.try_cast("long"))
    scores = F.transform(F.slice("cells", 3, F.greatest(F.size("cells") - 2, F.lit(0))),
                         lambda c: read_integer(c).try_cast("int"))
    scores = F.when(F.size("cells") > 2, scores).otherwise(F.array().cast("array<int>"))
    return data.select("upload_id", "line_no", idnum.alias("IDnum"),
                       read_number(F.get("cells", 1)).alias("age_in_months"),
                       scores.alias("scores"), F.col("n_cells").cast("int").alias("n_cells"))


def header_width_flags(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Files whose header cell count differs from 2 plus the scale's item count."""
    expected = expected_headers(catalog, lines.sparkSession).select("scale", "n_items")
    head = lines.where(F.col("line_no") == 1).select(
        "upload_id", "scale", F.size(F.split(F.regexp_replace("line", f"^{BOM}", ""), ",", -1)).alias("n_header"))
    return (head.join(expected, "scale", "left")
            .where(F.col("n_items").isNull() | (F.col("n_header") != F.col("n_items") + 2))
            .select("upload_id", "scale", "n_header", (F.col("n_items") + 2).alias("n_expected")))


def audit(classified: DataFrame) -> DataFrame:
    """Per file: copies, lines, skipped, header check, bad and good lines."""
    kind = F.col("kind")
    return classified.groupBy("upload_id").agg(
        F.max("copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("n_lines"),
        F.count_if(_is_skipped(F.col("line"))).alias("n_skipped"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("header_ok"))), F.lit(False)).alias("header_ok"),
        F.count_if(kind == "bad").alias("n_bad"), F.count_if(kind == "good").alias("n_good"))
