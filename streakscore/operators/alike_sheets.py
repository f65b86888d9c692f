"""Sites whose answer sheets are alike more often than chance explains, counted without comparing any two sheets.

Two sheets that differ in one or two positions have exactly two strings in common among those at most one change away from
each.  So every distinct sheet is counted under itself and under each of its single changes.  The squares of the counts there
give the number of alike pairs: the work grows with the number of distinct sheets, not of pairs, also where thousands of cases
give the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakscore.config import STRATUM
from streakscore.operators.replay import SHEET

GROUP = ("scale", STRATUM)
# Sums of squares pass the range of a long at some hundred million cases a band.
WIDE = "decimal(19,0)"


def _alike(n: Column, same: Column, near: Column) -> Column:
    """Pairs at most two positions apart, from the cases and the sums of squares of the counts under sheets and under changes."""
    return (near - (F.col("n_items") + 1) * same) / 4 + (same - n) / 2


def copied_sheets(sheets: DataFrame) -> DataFrame:
    """Per scale and site: pairs of its cases, alike pairs, and how many would be alike at the rate between sites.

    ``sheets`` has ``scale``, ``stratum``, ``site_code`` and ``sheet``, a string of 0 and 1 as long as the scale.  Only cases of
    the same scale and band make a pair (no band is a band of its own), and cases without a site make none.
    """
    counted = sheets.where("site_code is not null").groupBy(*GROUP, "site_code", SHEET).agg(F.count(F.lit(1)).alias("n"))
    changed = f"transform(sequence(1, length({SHEET})), i -> overlay({SHEET} placing if(substr({SHEET}, i, 1) = '0', '1', '0') from i for 1))"
    under = counted.select(*GROUP, "site_code", SHEET, "n", F.explode(F.expr(f"concat(array({SHEET}), {changed})")).alias("key"))
    met = under.groupBy(*GROUP, "key", "site_code").agg(
        F.sum("n").cast(WIDE).alias("near"), F.sum(F.when(F.col("key") == F.col(SHEET), F.col("n")).otherwise(0)).cast(WIDE).alias("own"))
    every = Window.partitionBy(*GROUP, "key")
    met = met.withColumns({"all_near": F.sum("near").over(every).cast(WIDE), "all_own": F.sum("own").over(every).cast(WIDE)})
    square = lambda a, b: F.sum(F.col(a) * F.col(b)).cast("double")
    # From here on one row per scale, band and site.
    site = met.groupBy(*GROUP, "site_code").agg(
        F.max(F.length("key")).alias("n_items"), F.sum("own").cast("double").alias("n"),
        square("own", "own").alias("same"), square("near", "near").alias("near"),
        square("own", "all_own").alias("all_same"), square("near", "all_near").alias("all_near"))
    site = site.withColumns({"pairs": F.expr("n * (n - 1) / 2"), "alike": _alike(F.col("n"), F.col("same"), F.col("near"))})
    band = Window.partitionBy(*GROUP)
    total = lambda c: F.sum(c).over(band)
    rated = site.withColumns({
        "apart": total("n") * (total("n") - 1) / 2 - total("pairs"),
        "apart_alike": _alike(total("n"), total("all_same"), total("all_near")) - total("alike")})
    expected = F.when(F.col("apart") > 0, F.col("pairs") * F.col("apart_alike") / F.col("apart")).otherwise(0.0)
    return rated.groupBy("scale", "site_code").agg(
        F.sum("pairs").cast("long").alias("n_pairs"), F.sum("alike").cast("long").alias("n_alike"),
        F.sum(expected).alias("n_expected")).where("n_pairs > 0")
