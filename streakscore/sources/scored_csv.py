"""Scored items as a headed CSV file: id, age, then one column per item in position order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakscore.sources.catalog import ScaleItems
from streakscore.sources.uploads import DECIMAL

WHOLE = r"^[+-]?[0-9]+\z"


def read_scored_items_csv(spark: SparkSession, path: str, items: ScaleItems) -> DataFrame:
    """One row per line of the file (or folder of files) at ``path``.

    ``NA`` and empty cells are NULL and all other values are kept as written.
    A header other than ``IDnum, age_in_months`` and the scale's items in
    order, letter for letter, stops the call.  A cell that is not a number (``NaN`` and ``Inf`` are none) stops the job,
    also where only other columns are used.
    """
    header = ",".join(["IDnum", "age_in_months", *items.items])
    # The reader itself compares headers without regard to case.
    other = spark.read.text(path).where((F.lower("value") == header.lower()) & (F.col("value") != header))
    if not other.isEmpty():
        raise ValueError(f"{path}: the header must be {header}")
    # All cells are read as text and checked in one condition, so none goes unseen where Spark reads few columns.
    names = header.split(",")
    cells = spark.read.schema(", ".join(f"`{name}` string" for name in names)).options(
        header=True, enforceSchema=False, mode="FAILFAST", nullValue="NA").csv(path).select(*[F.nullif(name, F.lit("")).alias(name) for name in names])
    whole = F.forall(F.array(*[n for n in names if n != "age_in_months"]),
                     lambda c: c.isNull() | (c.rlike(WHOLE) & c.try_cast("long").isNotNull()))
    age = F.col("age_in_months")
    sound = whole & (age.isNull() | (age.rlike(DECIMAL) & (F.abs(age.try_cast("double")) < float("inf"))))
    failed = F.raise_error(F.concat(F.lit("malformed row, a cell is not a number: "), F.to_json(F.struct(*names)))).cast("boolean")
    kinds = ["bigint", "double", *["int"] * items.n]
    return cells.where(F.when(sound, F.lit(True)).otherwise(failed)).select(
        *[F.col(name).cast(kind).alias(name) for name, kind in zip(names, kinds, strict=True)])
