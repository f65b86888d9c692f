"""Rescoring under the start and stop rules, and agreement with full scores.

The basal is the last 1 of the highest run of at least ``x + 1`` correct
answers: everything below it is assumed correct.  The ceiling is where the
lowest run of misses reaches ``y + 1``: everything above it is assumed
incorrect.  When the ceiling lies below the basal the ceiling test comes
first, so those items become 0.

The rescored long table, the per-case totals and the per-band agreement are
computed on the long table with the same case partitioning: the only shuffle
carrying response rows is the one by case; the agreement shuffles one row per
case into a handful of bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, POS, RESPONSE, STRATUM, AgeBand, DEFAULT_BANDS, RuleLengths
from streakscore.functions import (
    age_stratum,
    mean_difference,
    pearson_r,
    round_half_even,
    strict_sum,
)
from streakscore.functions.sqltext import ident, struct_of
from streakscore.operators.runs import Keys, whole_case, with_run_length


def with_points(long: DataFrame, keys: Keys = (CASE,), rules: RuleLengths = RuleLengths(),
                missing: str = "skip") -> DataFrame:
    """Add the case's ``basal_pos`` and ``ceiling_pos`` to every row."""
    r, pos = F.col(RESPONSE), F.col(POS)
    df = with_run_length(long, keys, missing, out="_run")
    w = whole_case(keys)
    return df.withColumns({
        "basal_pos": F.max(F.when((r == 1) & (F.col("_run") >= rules.x + 1), pos)).over(w).cast("int"),
        "ceiling_pos": F.min(F.when((r == 0) & (F.col("_run") == rules.y + 1), pos)).over(w).cast("int"),
    }).drop("_run")


def rescore(long: DataFrame, keys: Keys = (CASE,), rules: RuleLengths = RuleLengths(),
            missing: str = "skip") -> DataFrame:
    """Add ``basal_pos``, ``ceiling_pos`` and the ``rescored`` response.

    Items above the ceiling become 0; otherwise items below the basal become
    1; the rest keep their response.  A NULL point changes nothing.
    """
    pos = F.col(POS)
    df = with_points(long, keys, rules, missing)
    rescored = (F.when(pos > F.col("ceiling_pos"), F.lit(0))
                .when(pos < F.col("basal_pos"), F.lit(1))
                .otherwise(F.col(RESPONSE)))
    return df.withColumn("rescored", rescored.cast("int"))


def score_totals(long: DataFrame, keys: Keys = (CASE,), rules: RuleLengths = RuleLengths(),
                 missing: str = "skip", raw_first: int = 1, rescored_first: int = 1,
                 bands: Sequence[AgeBand] = DEFAULT_BANDS) -> DataFrame:
    """Raw and rescored totals per case, side by side.

    Each total sums its positions from ``*_first`` on and is NULL if a summed
    value is NULL.  Adds ``age_months`` and ``stratum`` when the long table
    has an age.
    """
    pos = F.col(POS)
    df = rescore(long, keys, rules, missing)
    aggs = [strict_sum(RESPONSE, pos >= raw_first).alias("raw_total"),
            strict_sum("rescored", pos >= rescored_first).alias("rescored_total")]
    has_age = AGE in long.columns
    if has_age:
        aggs.insert(0, F.max(AGE).alias(AGE))
    totals = df.groupBy(*keys).agg(*aggs)
    if has_age:
        totals = totals.withColumn(STRATUM, age_stratum(AGE, bands))
        return totals.select(*keys, AGE, STRATUM, "raw_total", "rescored_total")
    return totals


def agreement(totals: DataFrame, by: Sequence[str] = (STRATUM,), digits: int = 3,
              counts: bool = False, complete_only: bool = False) -> DataFrame:
    """Per group: Pearson r of raw and rescored totals and mean of raw minus rescored.

    Both are rounded half to even and are NULL if any total of the group is
    NULL; r is also NULL under two cases or with zero variance.  A NULL group
    key is a group of its own.  With ``counts``, ``n_cases`` and
    ``n_complete`` (cases with both totals) come from the same aggregation.
    With ``complete_only``, r and the mean are taken over the complete cases
    instead, so a group with some incomplete cases still gets a value; pair it
    with ``counts`` so the coverage is shown next to it.
    """
    complete = F.col("raw_total").isNotNull() & F.col("rescored_total").isNotNull()
    extra = []
    if counts:
        extra = [F.count(F.lit(1)).alias("n_cases"), F.count_if(complete).alias("n_complete")]
    raw, rescored = F.col("raw_total"), F.col("rescored_total")
    if complete_only:
        # Aggregates skip NULLs, so masking both totals by completeness
        # restricts every moment to the complete pairs.
        raw = F.when(complete, raw).cast("double")
        rescored = F.when(complete, rescored).cast("double")
        spread = F.stddev_samp(raw) * F.stddev_samp(rescored)
        r = F.when(spread > 0, F.covar_samp(raw, rescored) / spread)
        mean = F.avg(raw - rescored)
    else:
        r, mean = pearson_r(raw, rescored), mean_difference(raw, rescored)
    return totals.groupBy(*by).agg(
        *extra,
        round_half_even(r, digits).alias("r"),
        round_half_even(mean, digits).alias("mean_diff"),
    )


def rescored_wide(long: DataFrame, n_items: int, keys: Keys = (CASE,),
                  rules: RuleLengths = RuleLengths(), missing: str = "skip",
                  total_first: int = 1) -> DataFrame:
    """Wide rescored table: one column per position (i01, ...) and the total.

    The pivot values are the known positions, so no job is needed to find
    them and the output schema is fixed by the scale.
    """
    pos = F.col(POS)
    df = rescore(long, keys, rules, missing)
    labels = [f"i{p:02d}" for p in range(1, n_items + 1)]
    return df.groupBy(*keys).agg(
        position_cells(labels, "rescored").alias("_cells"),
        strict_sum("rescored", pos >= total_first).alias("rescored_total"),
    ).select(*keys, "_cells.*", "rescored_total")


def responses_wide(long: DataFrame, labels: Sequence[str], keys: Keys = (CASE,),
                   value: str = RESPONSE) -> DataFrame:
    """Pivot the long table to one column per position, named by ``labels``."""
    return (long.groupBy(*keys).agg(position_cells(labels, value, "INT").alias("_cells"))
            .select(*keys, "_cells.*"))


def position_cells(labels: Sequence[str], value: str, cast: str | None = None) -> Column:
    """Aggregate: a struct with one field per position (named by ``labels``,
    position 1 first) holding that position's ``value`` in the group."""
    v = ident(value)
    return struct_of([
        (label, f"CAST(max(CASE WHEN {ident(POS)} = {p} THEN {v} END) AS {cast})" if cast
         else f"max(CASE WHEN {ident(POS)} = {p} THEN {v} END)")
        for p, label in enumerate(labels, start=1)])
