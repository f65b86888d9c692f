"""Replaying recorded complete tests under start and stop rules.

A complete test is a string of its answers in item order (``0110...``), so finding a run is a search for a substring, and
a replay needs no window and no other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakscore.config import STRATUM
from streakscore.functions import mean_difference, pearson_r, round_half_even
from streakscore.operators.frequency import smallest_covering

SHEET = "sheet"


def complete_sheets(answers: DataFrame) -> DataFrame:
    """Rows whose ``responses`` are all 0 or 1, with them as the string ``sheet`` and their sum as ``raw_total``."""
    whole = answers.where(F.forall("responses", lambda r: F.coalesce(r.isin(0, 1), F.lit(False))))
    sheet = F.concat_ws("", F.col("responses").cast("array<string>"))
    return whole.withColumns({SHEET: sheet, "raw_total": F.length(F.replace(sheet, F.lit("0"), F.lit("")))}).drop("responses")


def start_of(run: str) -> Column:
    """Start position: ``run`` places below the top of the highest run of at least that many ones; NULL if none or 0."""
    found = f"locate(repeat('1', {run}), reverse({SHEET}))"
    return F.expr(f"if({found} > 0, nullif(length({SHEET}) - {found} + 1 - {run}, 0), null)")


def replayed(sheets: DataFrame, start: str = "s", start_rule: str = "start_rule", stop_rule: str = "stop_rule") -> DataFrame:
    """Adds ``lo`` and ``hi``, the first and last item given, ``n_given`` and ``replayed_total``.

    Items are given from the start upward until ``stop_rule`` misses in a row or the last item.  If one of the first
    ``start_rule`` items is a miss, items below the start are given, too, downward until ``start_rule`` of them in a row are
    correct or the first item.  Items below those given count as correct, items above as incorrect.  The three names
    are columns.
    """
    stop = f"locate(repeat('0', {stop_rule}), {SHEET}, {start})"
    back = f"locate(repeat('1', {start_rule}), reverse(left({SHEET}, {start} - 1)))"
    missed = f"locate('0', substring({SHEET}, {start}, {start_rule})) > 0"
    given = sheets.withColumns({
        "hi": F.expr(f"if({stop} > 0, {stop} + {stop_rule} - 1, length({SHEET}))"),
        "lo": F.expr(f"if({missed}, if({back} > 0, {start} - {back} - {start_rule} + 1, 1), {start})"),
    })
    correct = f"length(replace(substring({SHEET}, lo, hi - lo + 1), '0', ''))"
    return given.withColumns({"n_given": F.expr("hi - lo + 1"), "replayed_total": F.expr(f"lo - 1 + {correct}")})


def replay_summary(replays: DataFrame, by: Sequence[str], digits: int = 3) -> DataFrame:
    """Per group: cases, mean items given, and Pearson r and mean difference of raw and replayed totals."""
    return replays.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_cases"),
        round_half_even(F.avg("n_given"), digits).alias("mean_items"),
        round_half_even(pearson_r("raw_total", "replayed_total"), digits).alias("r"),
        round_half_even(mean_difference("raw_total", "replayed_total"), digits).alias("mean_diff"))


def replay_rule_lengths(sheets: DataFrame, lengths: Sequence[int], start_pct: int = 10) -> DataFrame:
    """Per scale, band and rule length: the band's start item under that length, and what replays from it give.

    ``sheets`` has ``scale``, ``stratum`` and the columns of ``complete_sheets``.  One length serves as start and as stop rule.
    The band's start is the lowest position reached by ``start_pct`` percent of its cases' starts, 1 if none has one.
    """
    if not lengths or min(lengths) < 2:
        raise ValueError("rule lengths must be at least 2")
    by = ("scale", STRATUM, "rule_length")
    tried = sheets.withColumn("rule_length", F.explode(F.array(*[F.lit(k) for k in lengths])))
    counted = tried.withColumn("start_pos", start_of("(rule_length - 1)")).groupBy(*by, "start_pos").agg(F.count(F.lit(1)).alias("n"))
    starts = smallest_covering(counted.where("start_pos is not null"), "start_pos", start_pct, by=by)
    # Scales times bands times lengths rows.
    few = F.broadcast(starts.select(F.col("scale").alias("_scale"), F.col(STRATUM).alias("_band"), F.col("rule_length").alias("_k"), "start_pos"))
    same = (F.col("scale") == F.col("_scale")) & F.col(STRATUM).eqNullSafe(F.col("_band")) & (F.col("rule_length") == F.col("_k"))
    placed = tried.join(few, same, "left").withColumn("start_pos", F.coalesce("start_pos", F.lit(1)).cast("int"))
    return replay_summary(replayed(placed, "start_pos", "rule_length", "rule_length"), ("scale", STRATUM, "rule_length", "start_pos"))
