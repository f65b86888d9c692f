"""Norms and quality measures from the answers of every case: reliability, item order, odd patterns, age norms.

Each groups one row a case into counts by small keys (scale, band, item, total, month) that combine in every task
before the shuffle.  What follows works on the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, POS, STRATUM


def reliability(sheets: DataFrame) -> DataFrame:
    """Per scale and band: complete cases, Cronbach's alpha and the standard error of measurement.

    ``sheets`` has ``scale``, ``stratum``, ``sheet`` and ``raw_total`` (see ``operators.replay.complete_sheets``).  Both are NULL under two
    cases, for a single item, or where all totals are equal.
    """
    by = ("scale", STRATUM)
    cells = sheets.select(*by, F.posexplode(F.split("sheet", "")).alias("_at", "_r")).where("_r <> ''")
    per_item = cells.groupBy(*by, "_at").agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if(F.col("_r") == "1").cast("double").alias("ones"))
    # The variance of an item answered 0 or 1 follows from its counts.
    items = per_item.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k"), F.sum(F.expr("try_divide(ones * (n - ones), n * (n - 1))")).alias("item_variance"))
    totals = sheets.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_cases"), F.var_samp("raw_total").alias("variance"), (F.min("raw_total") < F.max("raw_total")).alias("differ"))
    items = items.select(F.col("scale").alias("_scale"), F.col(STRATUM).alias("_band"), "k", "item_variance")
    both = totals.join(items, (F.col("scale") == F.col("_scale")) & F.col(STRATUM).eqNullSafe(F.col("_band")))
    alpha = F.expr("if(differ and k > 1, k / (k - 1) * (1 - item_variance / variance), null)")
    return both.withColumn("alpha", alpha).select(*by, "n_cases", "alpha", F.expr("sqrt(variance * (1 - alpha))").alias("sem"))


def item_order(answers: DataFrame) -> DataFrame:
    """Per scale, band and position: answers, pass rate, and the nearest rates that never rise with the position.

    ``answers`` has ``scale``, ``stratum`` and ``responses``.  The fitted rate is the least, over all stretches' starts up to the item, of the
    greatest mean rate of a stretch from there to the item or beyond (the min-max form of monotone least squares).
    """
    by = ("scale", STRATUM)
    cells = answers.select(*by, F.posexplode("responses").alias("_at", "_r")).where("_r in (0, 1)")
    rates = cells.groupBy(*by, (F.col("_at") + 1).alias(POS)).agg(
        F.count(F.lit(1)).alias("n_answers"), F.sum("_r").cast("long").alias("n_right"))
    # At most one entry an item of the scale.
    listed = rates.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(POS, "n_answers", "n_right"))).alias("items"))
    starts = listed.select(*by, "items", F.explode(F.expr("sequence(1, size(items))")).alias("a"))
    stretches = starts.select(*by, "a", F.posexplode(F.expr(
        "slice(aggregate(slice(items, a, size(items)), array(struct(0L as n, 0L as r)), (s, x) -> "
        "concat(s, array(struct(element_at(s, -1).n + x.n_answers as n, element_at(s, -1).r + x.n_right as r)))), 2, size(items))")).alias("_i", "s"))
    ends = stretches.select(*by, "a", (F.col("a") + F.col("_i")).alias("b"), F.expr("s.r / s.n").alias("mean"))
    beyond = Window.partitionBy(*by, "a").orderBy(F.desc("b"))
    least = ends.withColumn("most", F.max("mean").over(beyond)).groupBy(*by, F.col("b").alias("_order")).agg(F.min("most").alias("fitted_rate"))
    ordered = rates.withColumn("_order", F.row_number().over(Window.partitionBy(*by).orderBy(POS)))
    least = least.select(F.col("scale").alias("_scale"), F.col(STRATUM).alias("_band"), F.col("_order").alias("_b"), "fitted_rate")
    same = (F.col("scale") == F.col("_scale")) & F.col(STRATUM).eqNullSafe(F.col("_band")) & (F.col("_order") == F.col("_b"))
    return ordered.join(least, same).select(*by, POS, "n_answers", F.expr("n_right / n_answers").alias("pass_rate"), "fitted_rate")


def misfits(answers: DataFrame) -> DataFrame:
    """Per case and scale with a 0 and a 1: how far its answers run against the order from easy to hard.

    ``misfit`` is the share of its pairs of a 0 and a 1 in which the 1 has the higher position, and ``pct_below`` the percentage of the
    scale's cases with a lower one.
    """
    step = ("aggregate(responses, named_struct('zeros', 0L, 'ones', 0L, 'inverted', 0L), (s, r) -> named_struct("
            "'zeros', s.zeros + if(r <=> 0, 1, 0), 'ones', s.ones + if(r <=> 1, 1, 0), 'inverted', s.inverted + if(r <=> 1, s.zeros, 0L)))")
    counted = answers.select(CASE, "scale", F.expr(step).alias("s")).where("s.zeros > 0 and s.ones > 0")
    cases = counted.selectExpr(CASE, "scale", "s.zeros + s.ones as n_answers", "s.ones as n_correct", "s.inverted / (s.zeros * s.ones) as misfit")
    # Few values are possible: they are fractions of small whole numbers.
    values = cases.groupBy("scale", "misfit").agg(F.count(F.lit(1)).alias("n"))
    scale = Window.partitionBy("scale")
    below = F.coalesce(F.sum("n").over(scale.orderBy("misfit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = values.select("scale", "misfit", (100 * below / F.sum("n").over(scale)).alias("pct_below"))
    return cases.join(ranked, ["scale", "misfit"]).select(CASE, "scale", "n_answers", "n_correct", "misfit", "pct_below")


def age_norms(sheets: DataFrame, oldest: int = 258, reach: int = 6) -> DataFrame:
    """Percentile rank of every raw total at every month of age, from the complete cases within ``reach`` months of it.

    ``sheets`` has ``scale``, ``age_months``, ``sheet`` and ``raw_total``.  Half of the cases with the same total count as lower.
    """
    aged = sheets.where(F.col(AGE).between(0, oldest)).groupBy("scale", AGE, F.length("sheet").alias("n_items"), "raw_total").agg(F.count(F.lit(1)).alias("n"))
    months = F.expr(f"sequence(greatest(0, cast(ceil({AGE} - {reach}) as int)), least({oldest}, cast(floor({AGE} + {reach}) as int)))")
    near = aged.withColumn("month", F.explode(months)).groupBy("scale", "month", "n_items", "raw_total").agg(F.sum("n").alias("n"))
    every = near.select("scale", "month", "n_items").distinct().withColumn("raw_total", F.explode(F.expr("sequence(0, n_items)")))
    full = every.join(near, ["scale", "month", "n_items", "raw_total"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    group = Window.partitionBy("scale", "month")
    upto = F.sum("n").over(group.orderBy("raw_total").rowsBetween(Window.unboundedPreceding, 0))
    return full.withColumns({"n_cases": F.sum("n").over(group), "_upto": upto}).select(
        "scale", F.col("month").alias(AGE), F.col("raw_total").cast("int").alias("raw_total"), "n_cases",
        F.expr("100 * (_upto - n / 2) / n_cases").alias("percentile"))
