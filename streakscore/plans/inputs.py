"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``item_catalog``, ``examinees``, ``phy_scored_items`` (paper sheets of one
scale), ``sheet_uploads`` (uploaded sheet files, one row per line) and
``item_responses`` (tablet answer events).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from streakscore.sources.catalog import Catalog, ScaleItems, load_catalog
from streakscore.sources.paper import basis_long, sheet_basis
from streakscore.sources.scored_csv import read_scored_items_csv

PAPER_SCALE = "PHY"


# Column types of the tables whose columns are fixed.  Reading with a declared
# schema skips the job that infers it from file footers, and a file stored
# with other types fails at read time instead of producing silently retyped
# results.  The paper sheet table is inferred: its item columns follow the
# catalogue.
TABLE_SCHEMAS: dict[str, str] = {
    "item_catalog": "scale string, item string, pos int, n_items int, max_score int",
    "examinees": ("case_id bigint, site_code string, sex string, age_months double, "
                  "tested_at timestamp, mode string, examiner_note string"),
    "item_responses": ("response_id bigint, case_id bigint, scale string, item string, response int, "
                       "site_code string, device_id string, recorded_at timestamp, received_at timestamp"),
    "sheet_uploads": "upload_id string, line_no int, line string, uploaded_at timestamp",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, folder: str) -> Catalog:
    """The folder's item catalogue as it is now; it shapes plans (item columns, pivot values)."""
    return load_catalog(table(spark, folder, "item_catalog"))


def paper_items(spark: SparkSession, folder: str, scale: str = PAPER_SCALE) -> ScaleItems:
    return catalog(spark, folder).scale(scale)


def paper_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed paper sheets from ``phy_scored_items.parquet``, else from ``phy_scored_items.csv``."""
    try:
        return table(spark, folder, "phy_scored_items")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_scored_items_csv(spark, f"{folder.rstrip('/')}/phy_scored_items.csv", paper_items(spark, folder))


def paper_basis(spark: SparkSession, folder: str, scale: str = PAPER_SCALE) -> tuple[DataFrame, ScaleItems]:
    """Wide basis of the keyed paper sheets: copies once, conflicting ids out."""
    items = paper_items(spark, folder, scale)
    return sheet_basis(paper_sheets(spark, folder), items), items


def paper_long(spark: SparkSession, folder: str, scale: str = PAPER_SCALE,
               with_raw: bool = False) -> tuple[DataFrame, ScaleItems]:
    """Long form of the paper basis: ``case_id, age_months, item, pos, response``."""
    basis, items = paper_basis(spark, folder, scale)
    return basis_long(basis, items, with_raw=with_raw), items
