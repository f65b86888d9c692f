"""Checks of single items: the same item on paper and on a tablet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.config import POS


def mode_bias(sheets: DataFrame) -> DataFrame:
    """Per scale and position: odds of a correct answer on paper against on a tablet, for cases of equal total.

    ``sheets`` has ``scale``, ``on_paper``, ``responses`` (all 0 or 1) and ``raw_total``.  The odds ratio is pooled over the totals
    (Mantel-Haenszel): above 1 the item is easier on paper.  It is NULL where no total has a tablet case that is correct
    next to a paper case that is not.  Scales without cases in both modes have no rows.
    """
    cells = sheets.select("scale", "on_paper", "raw_total", F.posexplode("responses").alias("_at", "_r"))

    def count(on_paper: bool, response: int):
        return F.count_if((F.col("on_paper") == on_paper) & (F.col("_r") == response)).cast("double")

    by_total = cells.groupBy("scale", "_at", "raw_total").agg(
        count(True, 1).alias("a"), count(True, 0).alias("b"), count(False, 1).alias("c"), count(False, 0).alias("d"))
    pooled = by_total.groupBy("scale", "_at").agg(
        F.sum(F.expr("a * d / (a + b + c + d)")).alias("for"), F.sum(F.expr("b * c / (a + b + c + d)")).alias("against"),
        F.sum(F.expr("a + b")).cast("long").alias("n_paper"), F.sum(F.expr("c + d")).cast("long").alias("n_tablet"))
    return pooled.where("n_paper > 0 and n_tablet > 0").select(
        "scale", (F.col("_at") + 1).alias(POS), "n_paper", "n_tablet", F.expr("try_divide(`for`, against)").alias("odds_ratio"))
