"""Reports that test what the start and stop rules rely on, over every scale and mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, DEFAULT_CONFIG, ITEM, POS, STRATUM, AnalysisConfig
from streakscore.functions import age_stratum
from streakscore.operators import alike_sheets, calibration, design, item_checks, norms, replay, rule_stability
from streakscore.operators.profile import with_run_measures
from streakscore.plans.inputs import catalog as read_catalog
from streakscore.plans.scale_reports import case_answers, source_answers
from streakscore.session import materialize
from streakscore.sources import cases
from streakscore.sources.catalog import Catalog


def chosen_scales(rows: DataFrame, scales: Sequence[str] | None) -> DataFrame:
    return rows if scales is None else rows.where(F.col("scale").isin(list(scales)))


def banded_sheets(spark: SparkSession, folder: str, cat: Catalog, config: AnalysisConfig, scales: Sequence[str] | None) -> DataFrame:
    """Complete cases of every mode: ``case_id, scale, site_code, age_months, stratum, sheet, raw_total``."""
    sheets = replay.complete_sheets(chosen_scales(case_answers(spark, folder, cat), scales))
    return sheets.withColumn(STRATUM, age_stratum(AGE, config.bands)).drop("source")


def replay_rule_lengths(spark: SparkSession, folder: str, config: AnalysisConfig = DEFAULT_CONFIG,
                        lengths: Sequence[int] = tuple(range(2, 11)), scales: Sequence[str] | None = None) -> DataFrame:
    """Every complete test replayed under each rule length.

    Per scale, age band and length: the band's start item, cases, mean number of items given, and Pearson r and mean
    difference of full and replayed totals.  A short rule saves items and costs accuracy; this table shows how much.
    """
    sheets = materialize(banded_sheets(spark, folder, read_catalog(spark, folder), config, scales).select("scale", STRATUM, "sheet", "raw_total"))
    return replay.replay_rule_lengths(sheets, lengths, config.start_pct)


def with_items(rows: DataFrame, cat: Catalog) -> DataFrame:
    """Adds the item code of each (scale, pos)."""
    return rows.join(F.broadcast(cat.to_frame(rows.sparkSession).select("scale", ITEM, POS)), ["scale", POS])


def item_mode_bias(spark: SparkSession, folder: str, scales: Sequence[str] | None = None) -> DataFrame:
    """Items that are easier on paper than on a tablet, or the other way round, for cases of equal total.

    A case tested in both modes counts in both.  Only complete cases count.
    """
    cat = read_catalog(spark, folder)
    answers = chosen_scales(source_answers(spark, folder, cat), scales).withColumn("on_paper", F.col("source") != cases.SOURCES[2])
    whole = cases.preferred(answers, ("on_paper",)).where(F.forall("responses", lambda r: F.coalesce(r.isin(0, 1), F.lit(False))))
    totals = whole.withColumn("raw_total", F.aggregate("responses", F.lit(0), lambda a, b: a + b))
    return with_items(item_checks.mode_bias(totals), cat).select("scale", ITEM, POS, "n_paper", "n_tablet", "odds_ratio")


def calibrate_item_difficulty(spark: SparkSession, folder: str, scales: Sequence[str] | None = None) -> DataFrame:
    """How hard every catalogued item is, from all answers of all cases, complete or not.

    Difficulties should rise with the position: the start and stop rules assume that a scale runs from easy to hard.
    """
    cat = read_catalog(spark, folder)
    found = calibration.item_difficulties(chosen_scales(case_answers(spark, folder, cat), scales))
    rows = [(scale, item, pos, *(found[scale][pos - 1] if scale in found else (0, None)))
            for scale, item, pos, _ in cat.rows() if scales is None or scale in scales]
    return spark.createDataFrame(rows, "scale string, item string, pos int, n_answers long, difficulty double")


def scale_reliability(spark: SparkSession, folder: str, config: AnalysisConfig = DEFAULT_CONFIG,
                      scales: Sequence[str] | None = None) -> DataFrame:
    """Per scale and age band, how reliable raw totals are and how far a single one may be off."""
    sheets = banded_sheets(spark, folder, read_catalog(spark, folder), config, scales)
    return norms.reliability(materialize(sheets.select("scale", STRATUM, "sheet", "raw_total")))


def item_order_by_age(spark: SparkSession, folder: str, config: AnalysisConfig = DEFAULT_CONFIG,
                      scales: Sequence[str] | None = None) -> DataFrame:
    """Pass rate of every item in each age band, and the nearest rates that keep the easy-to-hard order."""
    cat = read_catalog(spark, folder)
    answers = chosen_scales(case_answers(spark, folder, cat), scales).withColumn(STRATUM, age_stratum(AGE, config.bands))
    rates = materialize(norms.item_order(answers))
    return with_items(rates, cat).select("scale", STRATUM, ITEM, POS, "n_answers", "pass_rate", "fitted_rate")


def unusual_answer_patterns(spark: SparkSession, folder: str, scales: Sequence[str] | None = None) -> DataFrame:
    """Cases whose answers contradict the easy-to-hard order, such as reversed or random answering."""
    answers = case_answers(spark, folder, read_catalog(spark, folder))
    return norms.misfits(materialize(chosen_scales(answers, scales).select(CASE, "scale", "responses")))


def smooth_age_norms(spark: SparkSession, folder: str, scales: Sequence[str] | None = None) -> DataFrame:
    """Norm table that changes smoothly with age: the percentile rank of every raw total at every month."""
    return norms.age_norms(banded_sheets(spark, folder, read_catalog(spark, folder), DEFAULT_CONFIG, scales))


def copied_sheets_by_site(spark: SparkSession, folder: str, config: AnalysisConfig = DEFAULT_CONFIG,
                          scales: Sequence[str] | None = None) -> DataFrame:
    """Sites with more nearly identical answer sheets than chance explains, a sign of copied or invented answers.

    Sheets count as alike if they differ in two answers at most; chance is the share of alike pairs between sites.
    """
    return alike_sheets.copied_sheets(banded_sheets(spark, folder, read_catalog(spark, folder), config, scales))


def banded_answers(spark: SparkSession, folder: str, cat: Catalog, config: AnalysisConfig, scales: Sequence[str] | None) -> DataFrame:
    """All cases of every mode with their band, written once."""
    answers = chosen_scales(case_answers(spark, folder, cat), scales).withColumn(STRATUM, age_stratum(AGE, config.bands))
    return materialize(answers.select(CASE, "scale", "site_code", STRATUM, "responses"))


def run_profile(answers: DataFrame, cat: Catalog) -> DataFrame:
    """Per case and scale: recovery run, ceiling gap and the top of the highest run of every length, written once."""
    longest = max((s.n for s in cat.scales.values()), default=1)
    return materialize(with_run_measures(answers, longest).drop("responses"))


def site_holdout_agreement(spark: SparkSession, folder: str, config: AnalysisConfig = DEFAULT_CONFIG,
                           scales: Sequence[str] | None = None) -> DataFrame:
    """The start and stop rules on cases that had no part in choosing them: each site under the rules of all others."""
    cat = read_catalog(spark, folder)
    answers = banded_answers(spark, folder, cat, config, scales)
    return rule_stability.site_holdout(run_profile(answers, cat), replay.complete_sheets(answers), config.coverage_pct, config.start_pct)


def rule_length_uncertainty(spark: SparkSession, folder: str, config: AnalysisConfig = DEFAULT_CONFIG,
                            scales: Sequence[str] | None = None) -> DataFrame:
    """The run lengths and start items of every scale, and how far they could differ in another sample of the same size."""
    cat = read_catalog(spark, folder)
    profile = run_profile(banded_answers(spark, folder, cat, config, scales), cat)
    lengths = F.broadcast(design.choose_rule_lengths(profile, config.coverage_pct, by=["scale"]).select("scale", "x", "y"))
    starts = profile.join(lengths, "scale").withColumn("start_pos", rule_stability.start_at("x"))
    chosen = design.stratum_start_items(starts, config.start_pct, by=["scale", STRATUM]).join(lengths, "scale")
    limits = rule_stability.resampled_limits(profile, config.coverage_pct, config.start_pct)
    limits = limits.withColumnsRenamed({"scale": "_scale", STRATUM: "_band"})
    same = (F.col("scale") == F.col("_scale")) & F.col(STRATUM).eqNullSafe(F.col("_band"))
    return chosen.join(limits, same, "left").select(
        "scale", STRATUM, "x", "x_lo", "x_hi", "y", "y_lo", "y_hi", "start_pos", "start_pos_lo", "start_pos_hi")
