"""All scales and modes together: one canonical long table and the reports on it.

The canonical table has one row per (case, scale, position), every position
of the scale present (NULL where no score exists), from three sources:

- ``paper_keyed``: the keyed PHY sheets (copies once, conflicting ids out);
- ``paper_upload``: uploaded COG/LNG sheet files (good lines of good files;
  a case whose lines differ in age or scores is left out, see ``conflicting_uploads``);
- ``tablet``: the current tablet answers (re-sends collapsed, corrections
  applied), on the full grid of the scale's positions.

Reports on it: agreement of full and rescored totals per scale and band,
run lengths and band start items chosen per scale, the spans and reversal
checks those choices imply, and per-item pass rates by mode.

If a (case, scale) came from more than one source, the first of them in
``streakscore.sources.cases.SOURCES`` is kept, so the table stays one row per position.  The age
is the register's age when it has one, else the age on the sheet.

Plan shape.  Each source is reduced to one row per case and scale, its answers an array, and partitioned by
``case_id`` on its own.  Choosing a source and attaching the register handle those rows; only then are they
exploded to one row per position, which keeps the partitioning, so the runs, the per-case totals and rule
measures reuse it.  Band and scale summaries shuffle one row per case into at most
(scales x bands) groups.  The register is joined by case id; adaptive
execution broadcasts it when it is small and otherwise sort-merges it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, DEFAULT_CONFIG, ITEM, POS, RESPONSE, STRATUM, AnalysisConfig
from streakscore.functions import age_stratum, percent
from streakscore.operators import design, scoring
from streakscore.operators.profile import with_run_measures
from streakscore.plans import tablet_reports
from streakscore.plans.inputs import PAPER_SCALE, paper_sheets, table
from streakscore.plans.inputs import catalog as read_catalog
from streakscore.session import materialize
from streakscore.sources import cases
from streakscore.sources.catalog import Catalog
from streakscore.sources.tablet import by_case, case_partitions, item_names

SCALE_KEYS = (CASE, "scale")


def source_answers(spark: SparkSession, folder: str, cat: Catalog) -> DataFrame:
    """One row per case, scale and source (see ``streakscore.sources.cases``), in more partitions the more rows there are."""
    sheets, lines, events = paper_sheets(spark, folder), table(spark, folder, "sheet_uploads"), table(spark, folder, "item_responses")
    partitions = case_partitions(sheets, lines, events)
    answers = (cases.keyed_answers(sheets, cat, PAPER_SCALE, partitions)
               .unionByName(cases.uploaded_answers(lines, cat, partitions))
               .unionByName(cases.tablet_answers(events, cat, partitions)))
    return by_case(answers, partitions)


def case_answers(spark: SparkSession, folder: str, cat: Catalog) -> DataFrame:
    """One row per case and scale: ``case_id, scale, source, age_months, responses, site_code``."""
    return cases.with_register(cases.preferred(source_answers(spark, folder, cat)), table(spark, folder, "examinees"))


def conflicting_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose uploaded lines differ in age or answers, which the all-scale reports leave out or take from the tablet feed."""
    return cases.conflicting_uploads(table(spark, folder, "sheet_uploads"), read_catalog(spark, folder))


def unify_responses(spark: SparkSession, folder: str, cat: Catalog | None = None) -> DataFrame:
    """The canonical long response table of every scale and mode (see module doc).

    Columns: ``case_id, scale, source, age_months, item, pos, n_items,
    response``; one row per (case_id, scale, pos).  ``cat`` is the folder's catalogue if it has been read already.
    """
    cat = cat or read_catalog(spark, folder)
    answers = case_answers(spark, folder, cat)
    long = answers.select(CASE, "scale", "source", AGE, F.size("responses").alias("n_items"),
                          F.posexplode("responses").alias("_at", RESPONSE))
    return long.select(CASE, "scale", "source", AGE, F.get(item_names(cat)[F.col("scale")], F.col("_at")).alias(ITEM),
                       (F.col("_at") + 1).alias(POS), "n_items", RESPONSE)


def scale_score_totals(unified: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (case, scale): source, age, band, basal, ceiling, raw and rescored totals."""
    totals = tablet_reports.scale_totals(unified, SCALE_KEYS, config.rules, carry=("source", AGE))
    return totals.withColumn(STRATUM, age_stratum(AGE, config.bands))


def score_agreement_by_scale(spark: SparkSession, folder: str,
                             config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scale and age band, over all modes: cases, Pearson r of raw and
    rescored totals, and mean of raw minus rescored (3 places, half-even).

    Tablet sessions often miss an item, which leaves that case's totals
    undefined, so r and the mean are taken over the complete cases (both
    totals defined); ``n_complete`` counts them next to ``n_cases``.  r is
    NULL under two complete cases or with zero variance.
    """
    totals = scale_score_totals(unify_responses(spark, folder), config)
    return scoring.agreement(totals, by=("scale", STRATUM), counts=True, complete_only=True).select(
        "scale", STRATUM, "n_cases", "n_complete", "r", "mean_diff")


def _longest(cat: Catalog) -> int:
    return max((s.n for s in cat.scales.values()), default=1)


def _chosen_rules(answers: DataFrame, longest: int,
                  config: AnalysisConfig) -> tuple[DataFrame, DataFrame]:
    """Per scale the chosen run lengths, and per (scale, band) the start item.

    ``answers`` has the rows of ``case_answers``; ``longest`` is the item count of the longest scale.

    The per-case profile (one row per case and scale) feeds both the choice
    of x and the start items that use it, so it is computed once.  Both
    results are bounded by the catalogue's scales times the bands.
    """
    profile = materialize(with_run_measures(answers.select(*SCALE_KEYS, AGE, "responses"), longest).drop("responses"))
    lengths = design.choose_rule_lengths(profile, config.coverage_pct, by=["scale"])
    # One row per scale, bounded by the catalogue, so broadcasting it is safe.
    x = F.broadcast(lengths.select("scale", F.col("x").alias("_x")))
    ends = profile.join(x, "scale", "left")
    end = F.get(F.col("hit_run_ends"), F.col("_x") - 1)
    starts = ends.select(*SCALE_KEYS, age_stratum(AGE, config.bands).alias(STRATUM),
                         F.nullif(end - F.col("_x"), F.lit(0)).cast("int").alias("start_pos"))
    band_starts = design.stratum_start_items(starts, config.start_pct, by=["scale", STRATUM])
    return lengths, band_starts


def rule_lengths_by_scale(spark: SparkSession, folder: str,
                          config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every scale: run lengths chosen from all its cases, and per-band start items.

    ``x`` and ``y`` are the smallest recovery run and ceiling gap covering 90%
    of the scale's cases; the start items then use the scale's own ``x``: per
    case, ``x`` places below the top of its highest run of at least ``x``
    correct answers, and per band the lowest start reached by 10% of the
    band's starts.  One row per (scale, band) with a start:
    ``scale, x, y, start_rule, stop_rule, stratum, start_pos, start_item``.
    """
    cat = read_catalog(spark, folder)
    lengths, band_starts = _chosen_rules(case_answers(spark, folder, cat), _longest(cat), config)
    return (band_starts.join(F.broadcast(lengths), "scale", "left")
            .select("scale", "x", "y", "start_rule", "stop_rule", STRATUM, "start_pos", "start_item"))


def _answers_with_rules(spark: SparkSession, folder: str,
                        config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The answers of every case and scale with its band, band start ``s`` and the scale's
    chosen ``x`` and ``y``.

    The answers, one row per case and scale, are written once to the shared
    folder and read by both the choice of rules and the rows they are attached
    to; the starts and lengths (scales times bands rows) are broadcast.
    """
    cat = read_catalog(spark, folder)
    answers = materialize(case_answers(spark, folder, cat).select(*SCALE_KEYS, "source", AGE, "responses"))
    lengths, band_starts = _chosen_rules(answers, _longest(cat), config)
    banded = answers.withColumn(STRATUM, age_stratum(AGE, config.bands))
    starts = F.broadcast(band_starts.select(F.col("scale").alias("_s_scale"), F.col(STRATUM).alias("_s_band"),
                                            F.col("start_pos").alias("s")))
    rules = F.broadcast(lengths.select("scale", "x", "y"))
    on_band = (F.col("scale") == F.col("_s_scale")) & F.col(STRATUM).eqNullSafe(F.col("_s_band"))
    return banded.join(starts, on_band, "left").drop("_s_scale", "_s_band").join(rules, "scale", "left")


def administered_span_by_scale(spark: SparkSession, folder: str,
                               config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Items each case of every scale and mode would take under its band's start
    item and its scale's chosen rule lengths.

    Starts and lengths come from ``rule_lengths_by_scale``.  ``lo`` is the
    highest position at or below the start that begins ``x + 1`` correct
    answers in a row (else 1), ``hi`` the lowest at or above it that ends
    ``y + 1`` misses in a row (else the last item), and ``n_skipped`` the items
    outside ``lo..hi``.  A case whose band has no start gets NULL span columns.
    One row per (case, scale).
    """
    answers = _answers_with_rules(spark, folder, config)
    spans = design.administered_span_by_rules(answers, (CASE, "scale", "source", STRATUM))
    return spans.select(CASE, "scale", "source", STRATUM, "x", "y", F.col("s").alias("start_pos"),
                        F.col("n").alias("n_items"), "lo", "hi", "n_skipped")


def reversal_coverage_by_scale(spark: SparkSession, folder: str,
                               config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scale and age band, over all modes: cases that needed easier items
    (a miss below the band's start item, ``n_need``), those of them that also
    miss within ``x`` items from the start and so would be sent back
    (``n_caught``, ``x`` being the scale's chosen length), and the percent
    caught (half-even, 4 places).  Bands without a start get NULLs.
    """
    answers = _answers_with_rules(spark, folder, config)
    cover = design.reversal_coverage_by_rules(answers, (CASE,), ("scale", STRATUM))
    return cover.select("scale", STRATUM, "n_need", "n_caught", "pct")


def item_pass_rates_by_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Per scale, mode and item: answered count, correct count and percent correct.

    Mode is ``paper`` (keyed or uploaded sheets) or ``tablet``.  Items are
    meant to run from easy to hard, so ``harder_than_next`` flags an item
    whose percent correct is below that of the next position in the same
    scale and mode: a place where the order looks wrong.  Percentages are
    rounded half to even to 4 places and NULL for an item nobody answered.

    The per-item counts combine map-side from the unified table, so only one
    row per item and task is shuffled; the order check is a window over the
    (at most a few hundred) item rows.
    """
    unified = unify_responses(spark, folder)
    mode = F.when(F.col("source") == "tablet", F.lit("tablet")).otherwise(F.lit("paper"))
    per_item = unified.groupBy("scale", mode.alias("mode"), ITEM, POS).agg(
        F.count(RESPONSE).alias("n"), F.count_if(F.col(RESPONSE) == 1).alias("n_correct"))
    pct = F.when(F.col("n") > 0, percent(F.col("n_correct"), F.col("n")))
    rated = per_item.withColumn("pct_correct", pct)
    nxt = F.lead("pct_correct").over(Window.partitionBy("scale", "mode").orderBy(POS))
    return rated.select("scale", "mode", ITEM, F.col(POS).cast("int").alias(POS), "n", "n_correct",
                        "pct_correct", (F.col("pct_correct") < nxt).alias("harder_than_next"))
