"""Frequency tables: count, percent and cumulative percent of a value.

Counting is a map-side combined aggregation, so only one row per distinct
value (and group) per task is shuffled.  The percentages are windows over the
counted table, which has at most one row per item position and group; the
ungrouped case therefore runs on a table bounded by the scale length, never
on response rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakscore.functions import percent


def frequency_table(df: DataFrame, value: str, by: Sequence[str] = (), digits: int = 4) -> DataFrame:
    """Per (group, non-NULL value): ``n``, ``pct`` and ``cum_pct``.

    ``pct = 100 * n / total`` and ``cum_pct = 100 * (running n in ascending
    value order) / total``, both rounded half to even; totals are within the
    group.  A NULL group key is a group of its own.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*by)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(group)
    return counted.select(
        *by, value, "n",
        percent(F.col("n"), total, digits).alias("pct"),
        percent(F.sum("n").over(running), total, digits).alias("cum_pct"),
    )


def share_of_total(df: DataFrame, by: Sequence[str], digits: int = 4) -> DataFrame:
    """Rows per group and their percentage of all rows."""
    counted = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*by, "n", percent(F.col("n"), F.sum("n").over(Window.partitionBy()),
                                            digits).alias("pct"))


def cumulative_share(df: DataFrame, value: str, by: Sequence[str], digits: int = 4) -> DataFrame:
    """Per (group, value): ``n`` and the cumulative percent of the group at or below it."""
    table = frequency_table(df, value, by, digits)
    return table.select(*by, value, "n", "cum_pct")


def smallest_covering(freq: DataFrame, value: str, target_pct: int,
                      by: Sequence[str] = ()) -> DataFrame:
    """Smallest value whose cumulative count reaches ``target_pct`` percent.

    Works on counts, not rounded percentages: the test is
    ``100 * running_n >= target_pct * total`` in exact integer arithmetic.
    """
    group = Window.partitionBy(*by)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = freq.select(*by, value, F.sum("n").over(running).alias("_run"),
                         F.sum("n").over(group).alias("_total"))
    reached = F.col("_run") * 100 >= F.col("_total") * target_pct
    return marked.groupBy(*by).agg(F.min(F.when(reached, F.col(value))).alias(value))
