"""Per-case measures of the start and stop rules, from the long response table.

``case_profile`` computes every per-case measure in one pass: the run windows
(one sort of each case's rows) followed by one aggregation by the case key.
Both reuse the partitioning by case, so a profile costs a single shuffle of the
long table, or none when the table is already partitioned by case.  Queries
select the columns they need and Catalyst prunes the rest of the work.

Columns of the profile (per case key):

- ``age_months``: the case's age, when the long table carries one
- ``first_miss_pos`` / ``first_miss_item``: lowest incorrect answer
- ``recovery_len``: length of the first run of 1s after a miss, NULL if none
- ``start_end``: last position of the highest run of at least ``x`` ones
- ``start_pos``: ``start_end - x``, NULL when that is 0 or there is no run
- ``basal_pos``: last 1 of the highest run of at least ``x + 1`` ones
- ``ceiling_pos``: the ``(y + 1)``-th 0 of the lowest run of that many zeros
- ``last_hit_pos`` / ``prev_hit_pos`` (and items): the two highest 1s; one hit
  fills both, no hit leaves both NULL
- ``gap_len``: items between those two hits, NULL with a single hit
- ``raw_total``: sum of responses from ``raw_first`` on; NULL if one is NULL
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakscore.config import AGE, ITEM, POS, RESPONSE, RuleLengths
from streakscore.functions import position_label, strict_sum
from streakscore.operators.runs import Keys, whole_case, with_rises, with_run_length


def with_runs(long: DataFrame, keys: Keys, missing: str = "skip") -> DataFrame:
    """The long table with ``run_pos``, ``rises`` and ``unknown`` added."""
    return with_rises(with_run_length(long, keys, missing), keys)


def case_profile(long: DataFrame, keys: Keys, rules: RuleLengths = RuleLengths(),
                 missing: str = "skip", raw_first: int = 1) -> DataFrame:
    """All per-case start/stop measures in one aggregation (see module doc)."""
    x, y = rules.x, rules.y
    r, pos = F.col(RESPONSE), F.col(POS)
    hit, miss = r == 1, r == 0
    df = with_runs(long, keys, missing)
    df = df.withColumn("_top_hit", F.max(F.when(hit, pos)).over(whole_case(keys)))
    run = F.col("run_pos")
    aggs = [
        F.min(F.when(miss, pos)).alias("first_miss_pos"),
        F.min_by(ITEM, F.when(miss, pos)).alias("first_miss_item"),
        F.count_if(hit & (F.col("rises") == 1) & ~F.col("unknown")).alias("_recovery"),
        F.max(F.when(hit & (run >= x), pos)).alias("start_end"),
        F.max(F.when(hit & (run >= x + 1), pos)).alias("basal_pos"),
        F.min(F.when(miss & (run == y + 1), pos)).alias("ceiling_pos"),
        F.max(F.when(hit, pos)).alias("last_hit_pos"),
        F.max_by(ITEM, F.when(hit, pos)).alias("last_hit_item"),
        F.max(F.when(hit & (pos < F.col("_top_hit")), pos)).alias("_below_top"),
        F.max_by(ITEM, F.when(hit & (pos < F.col("_top_hit")), pos)).alias("_below_top_item"),
        strict_sum(RESPONSE, pos >= raw_first).alias("raw_total"),
    ]
    if AGE in long.columns:
        aggs.insert(0, F.max(AGE).alias(AGE))
    prof = df.groupBy(*keys).agg(*aggs)
    prev_pos = F.when(F.col("last_hit_pos").isNotNull(),
                      F.coalesce("_below_top", "last_hit_pos"))
    prev_item = F.when(F.col("last_hit_pos").isNotNull(),
                       F.coalesce("_below_top_item", "last_hit_item"))
    start_pos = F.nullif(F.col("start_end") - x, F.lit(0))
    return prof.select(
        *keys, *([AGE] if AGE in long.columns else []),
        F.col("first_miss_pos").cast("int").alias("first_miss_pos"),
        "first_miss_item",
        F.nullif(F.col("_recovery"), F.lit(0)).cast("int").alias("recovery_len"),
        F.col("start_end").cast("int").alias("start_end"),
        start_pos.cast("int").alias("start_pos"),
        position_label(start_pos).alias("start_item"),
        F.col("basal_pos").cast("int").alias("basal_pos"),
        F.col("ceiling_pos").cast("int").alias("ceiling_pos"),
        F.col("last_hit_pos").cast("int").alias("last_hit_pos"),
        "last_hit_item",
        prev_pos.cast("int").alias("prev_hit_pos"),
        prev_item.alias("prev_hit_item"),
        F.when(F.col("last_hit_pos") > prev_pos,
               F.col("last_hit_pos") - prev_pos - 1).cast("int").alias("gap_len"),
        "raw_total",
    )


# Two neighbouring answers that end a recovery run: a rise, or a pair that cannot be told from one.
_RISE_OR_UNKNOWN = r"(?:01|0\.|\.\.|\.1)"
_RECOVERY = rf"^(?:(?!{_RISE_OR_UNKNOWN}).)*0(1(?:(?!{_RISE_OR_UNKNOWN}).)*)"


def answer_text(responses: str = "responses") -> Column:
    """An array of answers as text, one character each: ``0``, ``1``, ``.`` for a missing one, ``x`` for any other code."""
    code = lambda r: F.when(r.isNull(), ".").when(r.isin(0, 1), r.cast("string")).otherwise("x")
    return F.array_join(F.transform(responses, code), "")


def with_run_measures(cases: DataFrame, run_ends: int) -> DataFrame:
    """Adds ``recovery_len``, ``gap_len`` and ``hit_run_ends`` to cases whose answers are the array ``responses``.

    The first two are those of ``case_profile``.  Element ``k - 1`` of ``hit_run_ends`` is the last position of the highest run of
    at least ``k`` ones (missing cells skipped, NULL if there is none), for ``k`` up to ``run_ends``, so a start item for any
    run length can be read off.  Every row is measured on its own, without a window or a shuffle.
    """
    texts = cases.withColumn("_text", answer_text()).withColumns({
        "_down": F.reverse("_text"), "_known_down": F.reverse(F.replace("_text", F.lit("."), F.lit(""))),
        "_at": F.expr("filter(sequence(1, size(responses)), p -> responses[p - 1] is not null)"),
        "_recovery": F.regexp_extract(F.concat(F.lit("1"), "_text"), _RECOVERY, 1)})
    ends = ", ".join(f"get(_at, nullif(length(_known_down) - locate('{'1' * k}', _known_down), length(_known_down)))" for k in range(1, run_ends + 1))
    below = "locate('1', _down, locate('1', _down) + 1)"
    return texts.withColumns({
        "recovery_len": F.expr("nullif(length(_recovery) - length(replace(_recovery, '1', '')), 0)"),
        "gap_len": F.expr(f"if({below} > 0, {below} - locate('1', _down) - 1, null)"),
        "hit_run_ends": F.expr(f"array({ends})"),
    }).drop("_text", "_down", "_known_down", "_at", "_recovery")
