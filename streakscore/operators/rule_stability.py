"""How well the chosen run lengths and start items hold for other cases: sites left out, and resampled cases.

Both work on counts of equal cases.  ``profile`` has one row per case with ``scale``, ``stratum``, ``recovery_len``, ``gap_len``
and ``hit_run_ends`` (see ``streakscore.operators.profile``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakscore.config import STRATUM
from streakscore.operators.frequency import smallest_covering
from streakscore.operators.replay import replay_summary, replayed

SITE = ("scale", "site_code")


def start_at(x: str) -> Column:
    """Start position of a case for run length ``x``: ``x`` places below its highest run of that length; NULL if none or 0."""
    return F.expr(f"nullif(get(hit_run_ends, {x} - 1) - {x}, 0)")


def _without_own(counts: DataFrame, sites: DataFrame, on: Sequence[str], value: Sequence[str]) -> DataFrame:
    """For every site, the counts of all other cases: those of all cases less its own."""
    every = counts.groupBy(*on, *value).agg(F.sum("n").alias("n"))
    own = counts.join(sites, [*on, "site_code"]).select(*SITE, *value, (-F.col("n")).alias("n"))
    left = sites.join(every, list(on)).select(*SITE, *value, "n").unionByName(own)
    return left.groupBy(*SITE, *value).agg(F.sum("n").alias("n")).where("n > 0")


def site_holdout(profile: DataFrame, sheets: DataFrame, coverage_pct: int = 90, start_pct: int = 10) -> DataFrame:
    """Per scale and site: run lengths chosen without the site's cases, and how its complete cases fare under them.

    ``profile`` also has ``site_code``; cases without one only help to choose.  ``sheets`` has the columns of
    ``replay.complete_sheets`` with ``stratum`` and ``site_code``.  Tables of sites and their choices have at most (scales x
    sites x bands x items) rows.
    """
    sites = sheets.where("site_code is not null").select(*SITE).distinct()
    measures = F.expr("stack(2, 'x', recovery_len, 'y', gap_len) as (measure, length)")
    lengths = profile.select(*SITE, measures).where("length is not null").groupBy(*SITE, "measure", "length").agg(F.count(F.lit(1)).alias("n"))
    chosen = smallest_covering(_without_own(lengths, sites, ["scale"], ["measure", "length"]), "length", coverage_pct, by=(*SITE, "measure"))
    of = lambda m: F.max(F.when(F.col("measure") == m, F.col("length"))).cast("int").alias(m)
    rules = chosen.groupBy(*SITE).agg(of("x"), of("y")).where("x is not null and y is not null")
    tried = F.broadcast(rules.select("scale", "x").distinct())
    starts = profile.join(tried, "scale").withColumn("start_pos", start_at("x")).where("start_pos is not null")
    starts = starts.groupBy("scale", "x", "site_code", STRATUM, "start_pos").agg(F.count(F.lit(1)).alias("n"))
    others = _without_own(starts, rules.select(*SITE, "x"), ["scale", "x"], [STRATUM, "start_pos"])
    first = smallest_covering(others, "start_pos", start_pct, by=(*SITE, STRATUM)).select(
        F.col("scale").alias("_scale"), F.col("site_code").alias("_site"), F.col(STRATUM).alias("_band"), F.col("start_pos").alias("s"))
    same = (F.col("scale") == F.col("_scale")) & (F.col("site_code") == F.col("_site")) & F.col(STRATUM).eqNullSafe(F.col("_band"))
    placed = sheets.join(rules, list(SITE)).join(first, same, "left").withColumns({
        "s": F.coalesce("s", F.lit(1)).cast("int"), "start_rule": F.col("x") + 1, "stop_rule": F.col("y") + 1})
    return replay_summary(replayed(placed), (*SITE, "x", "y"))


LIMITS = "scale string, stratum string, x_lo int, x_hi int, y_lo int, y_hi int, start_pos_lo int, start_pos_hi int"


def _counts(drawn: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per resample, the drawn cases by value; kinds with value -1 have none and don't count."""
    out = np.zeros((len(drawn), int(values.max(initial=0)) + 1), dtype=np.int64)
    for value in np.unique(values[values > -1]):
        out[:, value] = drawn[:, values == value].sum(axis=1)
    return out


def _covering(counts: np.ndarray, pct: int) -> np.ndarray:
    """Per resample, the smallest value whose running count reaches pct percent; -1 without cases."""
    running = counts.cumsum(axis=1)
    reached = (running * 100 >= running[:, -1:] * pct) & (running > 0)
    return np.where(running[:, -1] > 0, reached.argmax(axis=1), -1)


def _limits(values: np.ndarray) -> tuple[int | None, int | None]:
    known = np.sort(values[values > -1])
    if not len(known):
        return None, None
    cut = int(0.025 * len(known))
    return int(known[cut]), int(known[-1 - cut])


def _resample(kinds: pd.DataFrame, coverage_pct: int, start_pct: int, resamples: int, seed: int) -> pd.DataFrame:
    """The limits of one scale, from its kinds of cases and how many there are of each."""
    draw = np.random.default_rng([seed, *kinds["scale"].iloc[0].encode()])
    # A fixed order, so that the same counts give the same limits.
    kinds = kinds.assign(starts=kinds["starts"].map(tuple)).sort_values(["part", "band", "length", "starts"])
    gaps, kinds = kinds[kinds["part"] == "y"], kinds[kinds["part"] == "x"]
    share = lambda rows: rows["n"].to_numpy() / rows["n"].sum()
    cases, tried = int(kinds["n"].sum()), list(kinds["tried"].iloc[0])
    length, gap, band = (rows.to_numpy() for rows in (kinds["length"], gaps["length"], kinds["band"]))
    starts = np.array(kinds["starts"].tolist(), dtype=np.int64).reshape(len(kinds), len(tried))
    x, y, start = [], [], {b: [] for b in np.unique(band)}
    for first in range(0, resamples, 200):
        size = min(200, resamples - first)
        y.append(_covering(_counts(draw.multinomial(cases, share(gaps), size), gap), coverage_pct))
        drawn = draw.multinomial(cases, share(kinds), size)
        x.append(_covering(_counts(drawn, length), coverage_pct))
        for b, found in start.items():
            positions = np.full(size, -1)
            for i, run in enumerate(tried):
                chosen = x[-1] == run
                if chosen.any():
                    positions[chosen] = _covering(_counts(drawn[np.ix_(chosen, band == b)], starts[band == b, i]), start_pct)
            found.append(positions)
    common = (*_limits(np.concatenate(x)), *_limits(np.concatenate(y)))
    # A band is its name after a mark, or no mark for cases without one.
    rows = [(kinds["scale"].iloc[0], b[1:] if b else None, *common, *_limits(np.concatenate(found))) for b, found in start.items()]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in LIMITS.split(", ")]).astype({c.split()[0]: "Int32" for c in LIMITS.split(", ")[2:]})


def resampled_limits(profile: DataFrame, coverage_pct: int = 90, start_pct: int = 10, resamples: int = 4000, seed: int = 1) -> DataFrame:
    """Limits that hold about 95% of resamples of the run lengths and start items, per scale and band.

    A resample draws as many cases as the scale has, with replacement, and chooses anew.  Equal cases are counted first and a
    resample is one multinomial draw over the counts, so a task holds the kinds of cases of one scale, not its cases.  A
    kind is a band, a recovery run and the starts for those run lengths that lie within six standard errors of being chosen.
    """
    scale = Window.partitionBy("scale")
    lengths = profile.where("recovery_len is not null").groupBy("scale", "recovery_len").agg(F.count(F.lit(1)).alias("n"))
    running = lengths.withColumns({"upto": F.sum("n").over(scale.orderBy("recovery_len")), "cases": F.sum("n").over(scale)})
    p = coverage_pct / 100
    spread = 6 * F.sqrt(F.lit(p * (1 - p)) * F.col("cases")) + 1
    possible = running.where((F.col("upto") >= p * F.col("cases") - spread) & (F.col("upto") - F.col("n") <= p * F.col("cases") + spread))
    # One row a scale.
    tried = F.broadcast(possible.groupBy("scale").agg(F.array_sort(F.collect_list("recovery_len")).alias("tried")))
    cases = profile.join(tried, "scale", "left").select(
        "scale", F.coalesce(F.concat(F.lit("="), STRATUM), F.lit("")).alias("band"), "recovery_len", "gap_len",
        F.coalesce("tried", F.expr("cast(array() as array<int>)")).alias("tried"), "hit_run_ends")
    starts = F.expr("transform(tried, x -> cast(coalesce(nullif(get(hit_run_ends, x - 1) - x, 0), -1) as int))")
    none = F.expr("cast(array() as array<int>)")
    kind = lambda part, band, length, tried, starts: cases.select(
        "scale", F.lit(part).alias("part"), band.alias("band"), F.coalesce(length, F.lit(-1)).alias("length"),
        tried.alias("tried"), starts.alias("starts")).groupBy("scale", "part", "band", "length", "tried", "starts").agg(F.count(F.lit(1)).alias("n"))
    kinds = kind("x", F.col("band"), F.col("recovery_len"), F.col("tried"), starts).unionByName(
        kind("y", F.lit(""), F.col("gap_len"), none, none))
    return kinds.groupBy("scale").applyInPandas(lambda rows: _resample(rows, coverage_pct, start_pct, resamples, seed), LIMITS)
