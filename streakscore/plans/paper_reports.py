"""Reports on the keyed paper sheets of one scale (PHY by default).

Each function takes a session and a data folder and returns a lazy
DataFrame.  They share one basis: the sheets with exact copies counted once and
ids keyed with conflicting values left out, cells other than 0 or 1 read as
missing, unpivoted to one row per case and item position.

Plan shape: the basis is one aggregation by case id (map-side combined), the
unpivot is narrow, and every per-case window and aggregate reuses that
partitioning, so a per-case report shuffles the sheets once.  Band- and
item-level summaries then shuffle one row per case or per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, DEFAULT_CONFIG, POS, RESPONSE, STRATUM, AnalysisConfig, RuleLengths
from streakscore.functions import (
    age_stratum,
    mean_difference,
    pearson_r,
    percent,
    position_label,
)
from streakscore.functions.sqltext import string_array
from streakscore.operators import design, runs, scoring
from streakscore.operators.frequency import frequency_table, share_of_total
from streakscore.operators.profile import case_profile
from streakscore.plans.inputs import paper_basis, paper_items, paper_long, paper_sheets, table
from streakscore.session import new_output_folder
from streakscore.sources import paper

KEYS = (CASE,)
RULES = DEFAULT_CONFIG.rules


def _profile(spark: SparkSession, folder: str, raw_first: int = 1,
             config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    long, _ = paper_long(spark, folder)
    return case_profile(long, KEYS, config.rules, raw_first=raw_first)


def _with_stratum(df: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn(STRATUM, age_stratum(AGE, config.bands))


# --- start rule / basal -----------------------------------------------------

def first_miss(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's lowest incorrect item (name and position); NULL if none."""
    return _profile(spark, folder).select(CASE, "first_miss_item", "first_miss_pos")


def recovery_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each case's first run of correct answers after a miss."""
    return _profile(spark, folder).select(CASE, "recovery_len")


def basal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """First miss, recovery run, age and every response (i01...) per case."""
    long, items = paper_long(spark, folder)
    labels = [f"i{p:02d}" for p in range(1, items.n + 1)]
    r, pos = F.col(RESPONSE), F.col(POS)
    df = runs.with_rises(long, KEYS)
    prof = df.groupBy(CASE).agg(
        F.min(F.when(r == 0, pos)).cast("int").alias("first_miss_pos"),
        F.min_by("item", F.when(r == 0, pos)).alias("first_miss_item"),
        F.nullif(F.count_if((r == 1) & (F.col("rises") == 1) & ~F.col("unknown")),
                 F.lit(0)).cast("int").alias("recovery_len"),
        F.max(AGE).alias(AGE), scoring.position_cells(labels, RESPONSE, "INT").alias("_cells"))
    return prof.select(CASE, "first_miss_item", "first_miss_pos", "recovery_len", AGE, "_cells.*")


def recovery_streak_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency table of recovery run lengths over all cases."""
    return frequency_table(_profile(spark, folder), "recovery_len").select(
        "recovery_len", "n", "pct", "cum_pct")


def _starts(spark: SparkSession, folder: str,
            config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    return _with_stratum(_profile(spark, folder, config=config), config).select(
        CASE, STRATUM, AGE, "start_item", "start_pos")


def start_items(spark: SparkSession, folder: str,
                config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Suggested start item per case: ``x`` places below the top of its highest
    run of at least ``x`` correct answers."""
    return _starts(spark, folder, config)


def start_item_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Within each age band, the distribution of suggested start items."""
    freq = frequency_table(_starts(spark, folder), "start_pos", by=[STRATUM])
    return freq.select(STRATUM, "start_pos", position_label("start_pos").alias("start_item"),
                       "n", "pct", "cum_pct")


def start_item_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Start item counts per band for plotting, without the top possible start."""
    _, items = paper_basis(spark, folder)
    top = items.n - RULES.x
    starts = _starts(spark, folder).where(F.col("start_pos").isNotNull() & (F.col("start_pos") != top))
    return starts.groupBy(STRATUM, "start_item").agg(F.count(F.lit(1)).alias("n"))


# --- stop rule / ceiling ----------------------------------------------------

def last_two_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest correct items of each case; cases without one are left out."""
    return (_profile(spark, folder).where(F.col("last_hit_pos").isNotNull())
            .select(CASE, "last_hit_item", "last_hit_pos", "prev_hit_item", "prev_hit_pos"))


def ceiling_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Items between each case's two highest correct answers."""
    return (_profile(spark, folder).where(F.col("last_hit_pos").isNotNull())
            .select(CASE, "last_hit_item", "last_hit_pos", "prev_hit_item", "prev_hit_pos", "gap_len"))


def ceiling_gap_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency table of the gaps between the two highest correct answers."""
    return frequency_table(_profile(spark, folder), "gap_len").select("gap_len", "n", "pct", "cum_pct")


def last_k_in_case(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest correct positions of each case, as ranked rows."""
    long, _ = paper_long(spark, folder)
    return runs.last_k_hits(long, 2, KEYS).select(CASE, POS, "item", F.col("rank").cast("int"))


# --- rescoring --------------------------------------------------------------

def basal_point(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's basal: last 1 of its highest run of at least ``x + 1`` ones."""
    return _profile(spark, folder).select(CASE, "basal_pos")


def ceiling_point(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's ceiling: the ``(y + 1)``-th 0 of its lowest long enough run of misses."""
    return _profile(spark, folder).select(CASE, "ceiling_pos")


def rescore_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every response with the case's basal and ceiling and the rescored value."""
    long, _ = paper_long(spark, folder)
    return scoring.rescore(long, KEYS, RULES).select(
        CASE, POS, RESPONSE, "basal_pos", "ceiling_pos", "rescored")


def _rescored_wide(spark: SparkSession, folder: str, total_first: int) -> DataFrame:
    long, items = paper_long(spark, folder)
    return scoring.rescored_wide(long, items.n, KEYS, RULES, total_first=total_first)


def rescored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rescored responses per case with the rescored total over all items."""
    return _rescored_wide(spark, folder, 1)


def rescored_scores_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rescored responses with the legacy total, which leaves out item 1."""
    return _rescored_wide(spark, folder, 2)


def _totals(spark: SparkSession, folder: str, raw_first: int, rescored_first: int,
            config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    long, _ = paper_long(spark, folder)
    return scoring.score_totals(long, KEYS, config.rules, raw_first=raw_first,
                                rescored_first=rescored_first, bands=config.bands)


def score_comparison(spark: SparkSession, folder: str,
                     config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw and rescored totals per case with age band."""
    return _totals(spark, folder, 1, 1, config)


def score_comparison_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and rescored totals per case over the legacy item ranges: raw from
    item 3 on, rescored from item 2 on."""
    return _totals(spark, folder, 3, 2)


def score_agreement(spark: SparkSession, folder: str,
                    config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per age band: correlation and mean difference of raw and rescored totals."""
    return scoring.agreement(_totals(spark, folder, 1, 1, config))


def score_agreement_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Per band agreement of the totals over the legacy item ranges."""
    return scoring.agreement(_totals(spark, folder, 3, 2))


def raw_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Total correct per case over all items, with age band."""
    return _with_stratum(_profile(spark, folder, 1)).select(CASE, AGE, STRATUM, "raw_total")


def raw_scores_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Raw totals over the legacy range, which leaves out items 1 and 2."""
    return _with_stratum(_profile(spark, folder, 3)).select(CASE, AGE, STRATUM, "raw_total")


def sort_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Raw totals listed by band, age and id ascending, missing values last."""
    df = raw_scores(spark, folder).select(STRATUM, AGE, CASE, "raw_total")
    return df.orderBy(F.asc_nulls_last(STRATUM), F.asc_nulls_last(AGE), F.asc_nulls_last(CASE))


def percent_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cases in each age band (a NULL band included)."""
    basis, _ = paper_basis(spark, folder)
    return share_of_total(_with_stratum(basis), [STRATUM])


def cumulative_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative distribution of raw totals within each band."""
    totals = raw_scores(spark, folder)
    freq = frequency_table(totals, "raw_total", by=[STRATUM])
    return freq.select(STRATUM, "raw_total", "n", "cum_pct")


def item_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: answered count and percent correct (half-even, 4 places)."""
    long, _ = paper_long(spark, folder)
    per_item = long.groupBy("item", POS).agg(
        F.count(RESPONSE).alias("n"), F.count_if(F.col(RESPONSE) == 1).alias("ones"))
    return per_item.select("item", POS, "n",
                           F.when(F.col("n") > 0, percent(F.col("ones"), F.col("n"))).alias("pct_correct"))


# --- choosing the rules -----------------------------------------------------

def choose_rule_lengths(spark: SparkSession, folder: str,
                        config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Start and stop run lengths covering 90% of recovery runs and ceiling gaps."""
    return design.choose_rule_lengths(_profile(spark, folder, config=config), config.coverage_pct)


def _band_starts(spark: SparkSession, folder: str,
                 config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    return design.stratum_start_items(_starts(spark, folder, config), config.start_pct)


def stratum_start_items(spark: SparkSession, folder: str,
                        config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """One recommended start item per band, reached by 90% of its cases."""
    return _band_starts(spark, folder, config)


def reversal_coverage(spark: SparkSession, folder: str,
                      config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per band, how many cases needing easier items a miss near the start catches."""
    long, _ = paper_long(spark, folder)
    return design.reversal_coverage(_with_stratum(long, config), _band_starts(spark, folder, config), config.rules)


def administered_span(spark: SparkSession, folder: str,
                      config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Items each case would take under its band's start item and the rules."""
    long, _ = paper_long(spark, folder)
    return design.administered_span(_with_stratum(long, config), _band_starts(spark, folder, config), config.rules)


# --- reshaping and row-level windows -----------------------------------------

def unpivot_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per case and item, labelled by position (i01...), missing cells kept."""
    long, _ = paper_long(spark, folder)
    return long.select(CASE, AGE, position_label(POS).alias("item"), POS, RESPONSE)


def unpivot_item_range(spark: SparkSession, folder: str, first: str = "PHY06",
                       last: str = "PHY48") -> DataFrame:
    """Long responses under original item names for the columns ``first`` to ``last``."""
    basis, items = paper_basis(spark, folder)
    names = list(items.items)
    lo, hi = names.index(first), names.index(last)
    chosen = names[lo:hi + 1]
    cells = F.slice("responses", lo + 1, hi - lo + 1)
    exploded = basis.select(CASE, AGE, F.posexplode(cells).alias("p0", RESPONSE))
    return exploded.select(
        CASE, AGE, F.get(string_array(chosen), F.col("p0")).alias("item"),
        (F.col("p0") + 1).cast("int").alias(POS), RESPONSE)


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Long responses without the missing cells."""
    return unpivot_responses(spark, folder).dropna(subset=[RESPONSE])


def filter_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Only the correct answers of every case."""
    long, _ = paper_long(spark, folder)
    return long.where(F.col(RESPONSE) == 1).select(CASE, POS, "item")


def filter_on_window(spark: SparkSession, folder: str) -> DataFrame:
    """Answers that are a recovery: a correct answer right after an incorrect one."""
    long, _ = paper_long(spark, folder)
    return runs.recovery_rows(long, KEYS).select(CASE, POS, "item")


def previous_response(spark: SparkSession, folder: str) -> DataFrame:
    """Each response with the one an item earlier (1 before the first item)."""
    long, _ = paper_long(spark, folder)
    return runs.with_previous(long, KEYS, default=1).select(
        CASE, POS, RESPONSE, F.col("prev_response").cast("int"))


def following_response(spark: SparkSession, folder: str) -> DataFrame:
    """Each response with the ones one and four items later."""
    long, _ = paper_long(spark, folder)
    return runs.with_following(long, (1, RULES.x), KEYS).select(
        CASE, POS, RESPONSE, "next_1", F.col(f"next_{RULES.x}").alias("next_4"))


def rise_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of incorrect-to-correct changes along each case."""
    long, _ = paper_long(spark, folder)
    return runs.with_rises(long, KEYS).select(CASE, POS, "rises", "unknown")


def run_length(spark: SparkSession, folder: str) -> DataFrame:
    """Length so far of the current run of equal answers, skipping missing cells."""
    long, _ = paper_long(spark, folder)
    return runs.with_run_length(long, KEYS).select(CASE, POS, RESPONSE, "run_pos")


def run_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Where runs of correct answers end and runs of misses reach the stop length."""
    long, _ = paper_long(spark, folder)
    return runs.with_run_boundaries(long, RULES.start_rule, RULES.stop_rule, KEYS).select(
        CASE, POS, "hit_run_end", "miss_run_stop")


def fill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Carry the last known response forward over missing cells."""
    long, _ = paper_long(spark, folder)
    return runs.with_fill_down(long, KEYS).select(CASE, POS, RESPONSE, "filled")


def fill_up(spark: SparkSession, folder: str) -> DataFrame:
    """Carry the next known response backward over missing cells."""
    long, _ = paper_long(spark, folder)
    return runs.with_fill_up(long, KEYS).select(CASE, POS, RESPONSE, "filled")


def case_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Each response with its case's highest correct and lowest incorrect positions."""
    long, _ = paper_long(spark, folder)
    return runs.with_case_extremes(long, KEYS).select(
        CASE, POS, RESPONSE, F.col("max_hit_pos").cast("int"), F.col("min_miss_pos").cast("int"))


def transpose_cases(spark: SparkSession, folder: str, case_ids: list[int] | None = None,
                    n_cases: int = 2) -> DataFrame:
    """Chosen cases side by side: one row per item, one column per case.

    The column list must be known to plan the pivot, so the cases are an
    explicit, short list: ``case_ids`` or, without it, the ``n_cases`` lowest
    ids of the basis (a small top-k, not a scan to the driver).
    """
    long, items = paper_long(spark, folder)
    if case_ids is None:
        basis, _ = paper_basis(spark, folder)
        case_ids = [r[CASE] for r in basis.select(CASE).orderBy(CASE).limit(n_cases).collect()]
    picked = long.where(F.col(CASE).isin(case_ids))
    cells = [F.max(F.when(F.col(CASE) == c, F.col(RESPONSE))).cast("int").alias(str(c))
             for c in case_ids]
    return picked.groupBy("item", POS).agg(*cells).select("item", POS, *[str(c) for c in case_ids])


# --- joins with the examinee register ----------------------------------------

def attach_case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered examinee with their paper raw total, if any."""
    ex = table(spark, folder, "examinees").select(CASE, "mode", AGE)
    totals = _profile(spark, folder).select(CASE, "raw_total", F.lit(True).alias("has_sheet"))
    out = ex.join(totals, CASE, "left")
    return out.select(CASE, "mode", AGE, "raw_total",
                      F.coalesce("has_sheet", F.lit(False)).alias("has_sheet"))


def expand_case_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Paper-mode examinees with each of their responses; a case without a
    sheet keeps one row with NULL position and response.

    Sheets are joined whole and taken apart afterwards.  Spark takes the arrays
    of answers for much smaller than they are, so it is told not to broadcast
    them."""
    ex = table(spark, folder, "examinees").where(F.col("mode") == "paper").select(CASE)
    basis, _ = paper_basis(spark, folder)
    cases = ex.join(basis.select(CASE, "responses").hint("merge"), CASE, "left")
    return cases.select(CASE, F.posexplode_outer("responses").alias("_at", RESPONSE)).select(
        CASE, (F.col("_at") + 1).alias(POS), RESPONSE)


def _registered_totals(spark: SparkSession, folder: str) -> DataFrame:
    ex = table(spark, folder, "examinees").select(
        CASE, "site_code", F.col(AGE).alias("register_age"))
    return _profile(spark, folder).select(CASE, AGE, "raw_total").join(ex, CASE, "inner")


def group_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: correlation of age and paper raw total over registered cases."""
    df = _registered_totals(spark, folder)
    return df.groupBy("site_code").agg(F.count(F.lit(1)).alias("n"),
                                       pearson_r(AGE, "raw_total").alias("r"))


def group_mean_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: mean of the sheet age minus the registered age."""
    df = _registered_totals(spark, folder)
    return df.groupBy("site_code").agg(F.count(F.lit(1)).alias("n"),
                                       mean_difference(AGE, "register_age").alias("mean_diff"))


# --- the stored sheets as keyed ---------------------------------------------

def rename_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item columns renamed by position to i01..., every stored row kept."""
    return paper.rename_items(paper_sheets(spark, folder))


def row_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the stored cells of every keyed row, stray codes included."""
    return paper.row_total(paper_sheets(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored rows as case id, age, filled cells and item count."""
    return paper.project_columns(paper_sheets(spark, folder))


def duplicate_sheet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids keyed more than once, telling exact copies from conflicting entries."""
    return paper.duplicate_sheet_report(paper_sheets(spark, folder), paper_items(spark, folder))


def merge_case_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every id in the register or on a sheet, with both ages."""
    return paper.merge_case_tables(table(spark, folder, "examinees"), paper_sheets(spark, folder),
                                   paper_items(spark, folder))


def load_paper_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the keyed sheets, quarantine conflicting ids and write the long
    response table under the session's shared folder; returns that table."""
    out = new_output_folder(spark, "paper_sheets")
    responses, _ = paper.load_paper_sheets(paper_sheets(spark, folder), paper_items(spark, folder), out)
    return spark.read.parquet(responses)
