"""Run ("gaps and islands") operators over the long response table.

The long table has one row per case and item position: the case key columns,
``pos`` and ``response`` (1 correct, 0 incorrect, NULL not scored).  Every
operator here is a window over the case ordered by position, so all of them
share one shuffle by the case key and one sort; cases have a bounded number of
items, so no window partition can grow with the data.

Runs skip missing cells by default: a run of equal answers continues across a
NULL cell, which itself belongs to no run.  ``missing="break"`` instead ends
a run at a NULL cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streakscore.config import CASE, POS, RESPONSE

Keys = Sequence[str]


def ordered(keys: Keys = (CASE,)) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(POS)


def upto_here(keys: Keys = (CASE,)) -> WindowSpec:
    return ordered(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_case(keys: Keys = (CASE,)) -> WindowSpec:
    return Window.partitionBy(*keys)


def _r() -> Column:
    return F.col(RESPONSE)


def with_run_length(long: DataFrame, keys: Keys = (CASE,), missing: str = "skip",
                    out: str = "run_pos") -> DataFrame:
    """Add the length so far of the current run of equal answers.

    ``1,1,0,1`` gives ``1,2,1,1``.  With ``missing="skip"`` the length counts
    the answered cells of the run (``1,NULL,1`` gives ``1,NULL,2``); with
    ``"break"`` a NULL cell ends the run.  NULL cells get a NULL length.
    """
    if missing not in ("skip", "break"):
        raise ValueError("missing must be 'skip' or 'break'")
    w, wc = ordered(keys), upto_here(keys)
    r = _r()
    if missing == "skip":
        # k = ordinal among answered cells; a run starts where an answer
        # differs from the previous answer.
        prev = F.last(r, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        df = long.withColumns({"_k": F.count(r).over(wc), "_prev": prev})
        start = F.when(r.isNotNull() & ~r.eqNullSafe(F.col("_prev")), F.col("_k"))
        df = df.withColumn("_start", F.max(start).over(wc))
        length = F.when(r.isNotNull(), F.col("_k") - F.col("_start") + 1)
    else:
        prev = F.lag(r, 1).over(w)
        df = long.withColumn("_prev", prev)
        start = F.when(~r.eqNullSafe(F.col("_prev")), F.col(POS))
        df = df.withColumn("_start", F.max(start).over(wc))
        length = F.when(r.isNotNull(), F.col(POS) - F.col("_start") + 1)
        df = df.withColumn("_k", F.lit(None))
    return df.withColumn(out, length.cast("int")).drop("_k", "_prev", "_start")


def with_rises(long: DataFrame, keys: Keys = (CASE,)) -> DataFrame:
    """Add the running count of incorrect-to-correct changes and an unknown flag.

    Before the first item the answer counts as correct, so a leading 1 is no
    rise.  A pair whose rise cannot be decided (a NULL after a 0 or a NULL,
    or a 1 after a NULL) makes this and every later position ``unknown``;
    ``rises`` counts decided rises only.
    """
    w, wc = ordered(keys), upto_here(keys)
    r = _r()
    rise = (r == 1) & (F.lag(r, 1, 1).over(w) == 0)
    df = long.withColumn("_rise", rise)
    return df.withColumns({
        "rises": F.coalesce(F.sum(F.col("_rise").cast("int")).over(wc), F.lit(0)).cast("int"),
        "unknown": F.max(F.col("_rise").isNull()).over(wc),
    }).drop("_rise")


def with_previous(long: DataFrame, keys: Keys = (CASE,), default: int | None = 1,
                  out: str = "prev_response") -> DataFrame:
    """Add the answer one position earlier; ``default`` before the first item."""
    return long.withColumn(out, F.lag(_r(), 1, default).over(ordered(keys)))


def with_following(long: DataFrame, offsets: Sequence[int] = (1,), keys: Keys = (CASE,),
                   prefix: str = "next_") -> DataFrame:
    """Add the answers ``offset`` positions later; NULL past the last item."""
    w = ordered(keys)
    return long.withColumns({f"{prefix}{k}": F.lead(_r(), k).over(w) for k in offsets})


def with_fill_down(long: DataFrame, keys: Keys = (CASE,), out: str = "filled") -> DataFrame:
    """Carry the last known answer forward over missing cells."""
    return long.withColumn(out, F.last(_r(), ignorenulls=True).over(upto_here(keys)))


def with_fill_up(long: DataFrame, keys: Keys = (CASE,), out: str = "filled") -> DataFrame:
    """Carry the next known answer backward over missing cells."""
    frame = ordered(keys).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return long.withColumn(out, F.first(_r(), ignorenulls=True).over(frame))


def with_case_extremes(long: DataFrame, keys: Keys = (CASE,)) -> DataFrame:
    """Add the case's highest correct and lowest incorrect positions to every row."""
    w = whole_case(keys)
    return long.withColumns({
        "max_hit_pos": F.max(F.when(_r() == 1, F.col(POS))).over(w),
        "min_miss_pos": F.min(F.when(_r() == 0, F.col(POS))).over(w),
    })


def with_run_boundaries(long: DataFrame, hit_len: int, miss_len: int, keys: Keys = (CASE,),
                        missing: str = "skip") -> DataFrame:
    """Flag the last 1 of each run of at least ``hit_len`` ones and the
    ``miss_len``-th 0 of each run of zeros that long; false elsewhere."""
    df = with_run_length(long, keys, missing, out="_run")
    if missing == "skip":
        after = ordered(keys).rowsBetween(1, Window.unboundedFollowing)
        nxt = F.first(_r(), ignorenulls=True).over(after)
    else:
        nxt = F.lead(_r(), 1).over(ordered(keys))
    hit_end = (_r() == 1) & (F.col("_run") >= hit_len) & ~F.coalesce(nxt == 1, F.lit(False))
    miss_stop = (_r() == 0) & (F.col("_run") == miss_len)
    return df.withColumns({
        "hit_run_end": F.coalesce(hit_end, F.lit(False)),
        "miss_run_stop": F.coalesce(miss_stop, F.lit(False)),
    }).drop("_run")


def last_k_hits(long: DataFrame, k: int = 2, keys: Keys = (CASE,)) -> DataFrame:
    """The ``k`` highest correctly answered positions of each case, as rows.

    Adds ``rank`` (1 for the highest).  Spark plans the rank filter as a
    per-partition group limit, so only ``k`` rows per case leave each task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(POS).desc())
    return (long.where(_r() == 1).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def recovery_windows(long: DataFrame, keys: Keys = (CASE,)) -> DataFrame:
    """Rows of the first run of 1s that follows a miss (see ``with_rises``)."""
    df = with_rises(long, keys)
    return df.where((_r() == 1) & (F.col("rises") == 1) & ~F.col("unknown"))


def recovery_rows(long: DataFrame, keys: Keys = (CASE,)) -> DataFrame:
    """Answers that are a recovery: a 1 right after a 0 (position 1 never is)."""
    prev = F.lag(_r(), 1).over(ordered(keys))
    return long.withColumn("_prev", prev).where((_r() == 1) & (F.col("_prev") == 0)).drop("_prev")
