"""Reports on uploaded sheet files (COG and LNG paper sheets as CSV lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakscore.plans.inputs import catalog as read_catalog
from streakscore.plans.inputs import table
from streakscore.session import materialize, new_output_folder, write_table
from streakscore.sources import uploads


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    cat = read_catalog(spark, folder)
    lines = uploads.unique_lines(table(spark, folder, "sheet_uploads"))
    return uploads.classify_lines(lines, cat)


def parse_sheet_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the uploaded files into long responses, quarantining what does not fit.

    Files with a header that does not match their scale, and lines with the
    wrong number of cells or an id that is not an integer, are written with
    a reason to a quarantine table under the session's shared folder; the
    long responses are written next to it and returned.
    """
    cat = read_catalog(spark, folder)
    classified = materialize(_classified(spark, folder))
    out = new_output_folder(spark, "sheet_uploads")
    write_table(uploads.rejected_lines(classified), f"{out}/quarantine")
    write_table(uploads.long_responses(classified, cat), f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def read_responses_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every uploaded file as a typed wide row.

    Files whose header has a different number of cells than the scale needs
    are written to a flag table under the session's shared folder.
    """
    cat = read_catalog(spark, folder)
    lines = uploads.unique_lines(table(spark, folder, "sheet_uploads"))
    out = new_output_folder(spark, "sheet_rows")
    write_table(uploads.header_width_flags(lines, cat), f"{out}/header_flags")
    return uploads.wide_rows(lines)


def sheet_upload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: copies, lines read, skipped, header check, bad and good lines."""
    return uploads.audit(_classified(spark, folder))
