"""Choosing the rules: run lengths, band start items, and what the rules imply.

These turn the per-case measures into decisions an analyst would otherwise
make by reading frequency tables:

- ``choose_rule_lengths``: the shortest start and stop runs that cover a target
  share of cases' recovery runs and ceiling gaps;
- ``stratum_start_items``: one start item per age band, low enough that most of
  the band's cases start at or above it;
- ``reversal_coverage``: per band, how many cases that need easier items would
  be sent back by a miss near the start;
- ``administered_span``: the items each case would actually take.

Band-level tables have one row per band, so joining them back to cases is a
broadcast of a table whose size is fixed by the band list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.config import CASE, POS, RESPONSE, STRATUM, RuleLengths
from streakscore.functions import percent, position_label
from streakscore.operators.frequency import smallest_covering
from streakscore.operators.profile import answer_text
from streakscore.operators.runs import Keys, ordered, whole_case


def choose_rule_lengths(profile: DataFrame, target_pct: int = 90, by: Sequence[str] = (),
                        equal: bool = False) -> DataFrame:
    """Smallest recovery run ``x`` and ceiling gap ``y`` covering ``target_pct``.

    ``profile`` has ``recovery_len`` and ``gap_len`` per case.  Each length is
    the smallest value with at least ``target_pct`` percent of the non-NULL
    values at or below it.  ``equal=True`` uses the larger of the two for
    both.  One row per group with a measured value (exactly one row when
    ungrouped): ``x, y, start_rule, stop_rule``.
    """
    stacked = profile.select(*by, F.explode(F.array(
        F.struct(F.lit("x").alias("measure"), F.col("recovery_len").alias("length")),
        F.struct(F.lit("y").alias("measure"), F.col("gap_len").alias("length")),
    )).alias("m")).select(*by, "m.measure", "m.length").where(F.col("length").isNotNull())
    counted = stacked.groupBy(*by, "measure", "length").agg(F.count(F.lit(1)).alias("n"))
    chosen = smallest_covering(counted, "length", target_pct, by=[*by, "measure"])
    out = chosen.groupBy(*by).agg(
        F.max(F.when(F.col("measure") == "x", F.col("length"))).cast("int").alias("x"),
        F.max(F.when(F.col("measure") == "y", F.col("length"))).cast("int").alias("y"))
    if equal:
        both = F.greatest("x", "y")
        out = out.withColumns({"x": both, "y": both})
    return out.select(*by, "x", "y", (F.col("x") + 1).alias("start_rule"),
                      (F.col("y") + 1).alias("stop_rule"))


def stratum_start_items(starts: DataFrame, pct: int = 10, by: Sequence[str] = (STRATUM,)) -> DataFrame:
    """Per band: the lowest start position reached by ``pct`` percent of its starts.

    ``starts`` has one row per case with the band and ``start_pos``.  Bands
    without a non-NULL start get no row.
    """
    counted = (starts.where(F.col("start_pos").isNotNull())
               .groupBy(*by, "start_pos").agg(F.count(F.lit(1)).alias("n")))
    chosen = smallest_covering(counted, "start_pos", pct, by=by)
    return chosen.select(*by, F.col("start_pos").cast("int").alias("start_pos"),
                         position_label("start_pos").alias("start_item"))


def _attach_band_start(long: DataFrame, band_starts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join the band start ``s`` to every row, NULL band equal to NULL."""
    s = band_starts.select(*[F.col(c).alias(f"_b_{c}") for c in by], F.col("start_pos").alias("s"))
    cond = None
    for c in by:
        test = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        cond = test if cond is None else cond & test
    joined = long.join(F.broadcast(s), cond, "left")
    return joined.drop(*[f"_b_{c}" for c in by])


def reversal_coverage(long: DataFrame, band_starts: DataFrame, rules: RuleLengths = RuleLengths(),
                      keys: Keys = (CASE,), by: Sequence[str] = (STRATUM,)) -> DataFrame:
    """Per band: cases with a miss below the band start ``s`` (``n_need``), those
    of them that also miss within ``s .. s + x`` (``n_caught``) and the percent.

    ``long`` carries the band column(s).  Bands without a start get NULLs.
    """
    df = _attach_band_start(long, band_starts, by).withColumn("x", F.lit(rules.x))
    return reversal_coverage_by_rules(df, keys, by)


def reversal_coverage_by_rules(long: DataFrame, keys: Keys = (CASE,),
                               by: Sequence[str] = (STRATUM,)) -> DataFrame:
    """As ``reversal_coverage``, with the start ``s`` and ``x`` given per row
    (constant per key), so each scale can use its own chosen length.

    ``long`` may also have one row per key, with all its answers in the array ``responses``."""
    if "responses" in long.columns:
        per_case = long.withColumn("_text", answer_text()).select(
            *by, "s", F.expr("locate('0', left(_text, s - 1)) > 0").alias("need"),
            F.expr("locate('0', substring(_text, s, x + 1)) > 0").alias("near"))
    else:
        r, pos, s, x = F.col(RESPONSE), F.col(POS), F.col("s"), F.col("x")
        per_case = long.groupBy(*keys, *by).agg(
            F.max("s").alias("s"),
            F.bool_or((r == 0) & (pos < s)).alias("need"),
            F.bool_or((r == 0) & pos.between(s, s + x)).alias("near"))
    has_s = F.max(F.col("s").isNotNull())
    per_band = per_case.groupBy(*by).agg(
        has_s.alias("_has_s"),
        F.count_if(F.col("need")).alias("_need"),
        F.count_if(F.col("need") & F.col("near")).alias("_caught"))
    need = F.when(F.col("_has_s"), F.col("_need"))
    caught = F.when(F.col("_has_s"), F.col("_caught"))
    return per_band.select(
        *by, need.cast("long").alias("n_need"), caught.cast("long").alias("n_caught"),
        F.when(F.col("_has_s") & (F.col("_need") > 0),
               percent(F.col("_caught"), F.col("_need"))).alias("pct"))


def administered_span(long: DataFrame, band_starts: DataFrame, rules: RuleLengths = RuleLengths(),
                      keys: Keys = (CASE,), by: Sequence[str] = (STRATUM,)) -> DataFrame:
    """Items each case would take from its band's start ``s`` under the rules.

    ``lo`` is the highest position at or below ``s`` that begins ``x + 1``
    correct answers in a row, else 1.  ``hi`` is the lowest position at or
    above ``s`` that ends ``y + 1`` misses in a row, else the last item.
    ``n_skipped = n - (hi - lo + 1)``.  NULL cells are neither correct nor
    incorrect.  All NULL for a case whose band has no start.
    """
    r, pos, s = F.col(RESPONSE), F.col(POS), F.col("s")
    w = ordered(keys)
    df = _attach_band_start(long, band_starts, by)
    df = df.withColumns({
        "_hits_ahead": F.sum((r == 1).cast("int")).over(w.rowsBetween(0, rules.x)),
        "_miss_behind": F.sum((r == 0).cast("int")).over(w.rowsBetween(-rules.y, 0)),
        "_n": F.count(F.lit(1)).over(whole_case(keys)),
    })
    per_case = df.groupBy(*keys).agg(
        F.max("s").alias("s"), F.max("_n").alias("n"),
        F.max(F.when((F.col("_hits_ahead") == rules.x + 1) & (pos <= s), pos)).alias("_lo"),
        F.min(F.when((F.col("_miss_behind") == rules.y + 1) & (pos >= s), pos)).alias("_hi"))
    has_s = F.col("s").isNotNull()
    lo = F.when(has_s, F.coalesce("_lo", F.lit(1)))
    hi = F.when(has_s, F.coalesce("_hi", F.col("n")))
    return per_case.select(
        *keys, lo.cast("int").alias("lo"), hi.cast("int").alias("hi"),
        (F.col("n") - (hi - lo + 1)).cast("int").alias("n_skipped"))


def administered_span_by_rules(answers: DataFrame, keys: Keys = (CASE,)) -> DataFrame:
    """As ``administered_span``, with the start and rule lengths given per row.

    ``answers`` has one row per key with all its answers in the array ``responses``, or a row for every position ``1..n`` of
    each key.  ``s`` (the start position), ``x`` and ``y`` are constant per key, so each scale can use its own chosen lengths.
    A run is found as a piece of the case's answers written as text, so a case needs no window.
    Columns: keys, ``s``, ``x``, ``y``, ``n``, ``lo``, ``hi``, ``n_skipped``.
    """
    if "responses" not in answers.columns:
        in_order = F.array_sort(F.collect_list(F.struct(POS, RESPONSE)))
        answers = answers.groupBy(*keys).agg(*[F.max(c).alias(c) for c in "sxy"], in_order[RESPONSE].alias("responses"))
    cases = answers.select(*keys, *[F.col(c).cast("int").alias(c) for c in "sxy"], F.size("responses").alias("n"), answer_text().alias("_text"))
    upto = "reverse(left(_text, s + x))"
    hits, misses = f"locate(repeat('1', x + 1), {upto})", "locate(repeat('0', y + 1), _text, greatest(s - y, 1))"
    spans = cases.withColumns({
        "lo": F.expr(f"if(s is null, null, if({hits} > 0, length({upto}) - {hits} + 1 - x, 1))"),
        "hi": F.expr(f"if(s is null, null, if({misses} > 0, {misses} + y, n))"),
    })
    return spans.select(*keys, "s", "x", "y", "n", "lo", "hi", F.expr("n - (hi - lo + 1)").alias("n_skipped"))
