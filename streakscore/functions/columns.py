"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM and take part in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakscore.config import DEFAULT_BANDS, AgeBand
from streakscore.functions.sqltext import ident, string_array, string_literal


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_stratum(age: str | Column, bands: Sequence[AgeBand] = DEFAULT_BANDS) -> Column:
    """Label of the inclusive band holding ``age``; NULL outside every band.

    Bands are exact: 23.5 lies between the first two bands and gets NULL, as
    do missing ages and ages above the last band.
    """
    if isinstance(age, str):
        a = ident(age)
        branches = " ".join(
            f"WHEN {a} <= {_number(b.hi)} THEN {string_literal(b.label)}" if b.lo is None else
            f"WHEN {a} BETWEEN {_number(b.lo)} AND {_number(b.hi)} THEN {string_literal(b.label)}"
            for b in bands)
        return F.expr(f"CASE {branches} ELSE CAST(NULL AS STRING) END")
    expr = None
    for band in bands:
        test = age <= band.hi if band.lo is None else age.between(band.lo, band.hi)
        expr = F.when(test, F.lit(band.label)) if expr is None else expr.when(test, F.lit(band.label))
    return expr.otherwise(F.lit(None).cast("string"))


def _number(value: float) -> str:
    """A band bound as a SQL number: integers as such, other values as doubles."""
    return str(int(value)) if float(value).is_integer() else f"{float(value)!r}D"


def position_label(pos: str | Column) -> Column:
    """``i`` followed by the position with at least two digits (i01, i37, i100)."""
    pos = col(pos)
    return F.when(pos.isNotNull(), F.format_string("i%02d", pos))


def name_at(names: Sequence[str], pos: str | Column) -> Column:
    """Look up the item name at a 1-based position; NULL for a NULL position."""
    return F.get(string_array(names), col(pos) - 1)


def binary_response(cell: str | Column) -> Column:
    """A scored cell as a response: 0 or 1 kept, any other code NULL."""
    cell = col(cell)
    return F.when(cell.isin(0, 1), cell.cast("int"))


def is_hit(response: str | Column = "response") -> Column:
    return col(response) == 1


def is_miss(response: str | Column = "response") -> Column:
    return col(response) == 0


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` places with exact ties to the even digit."""
    return F.bround(value, digits)


def percent(part: Column, whole: Column, digits: int = 4) -> Column:
    """``100 * part / whole`` rounded half to even; NULL when ``whole`` is 0."""
    return round_half_even(
        F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")), digits)


def strict_sum(value: str | Column, where: Column | None = None) -> Column:
    """Aggregate: sum of ``value`` over the rows selected by ``where``.

    NULL as soon as one selected value is NULL, the way a row total of scored
    items is undefined when a cell is missing.
    """
    value = col(value)
    if where is not None:
        value = F.when(where, value)
        selected = F.count(F.when(where, F.lit(1)))
    else:
        selected = F.count(F.lit(1))
    return F.when(F.count(value) == selected, F.sum(value).cast("long"))


def row_sum(cells: Iterable[str | Column]) -> Column:
    """Sum across columns of one row; NULL if any cell is NULL."""
    cells = list(cells)
    if all(isinstance(c, str) for c in cells):
        return F.expr(" + ".join(f"CAST({ident(c)} AS BIGINT)" for c in cells))
    cells = [col(c).cast("long") for c in cells]
    total = cells[0]
    for c in cells[1:]:
        total = total + c
    return total


def pearson_r(a: str | Column, b: str | Column) -> Column:
    """Aggregate: sample Pearson correlation of ``a`` and ``b``.

    NULL if any value of either is NULL, with fewer than two rows, or when
    either has zero variance.  Built from covariance and standard deviations
    rather than ``corr`` so a constant column yields NULL instead of a
    division error.
    """
    a, b = col(a).cast("double"), col(b).cast("double")
    complete = F.count(a - b) == F.count(F.lit(1))
    spread = F.stddev_samp(a) * F.stddev_samp(b)
    return F.when(complete & (spread > 0), F.covar_samp(a, b) / spread)


def mean_difference(a: str | Column, b: str | Column) -> Column:
    """Aggregate: mean of ``a - b``; NULL if any value of either is NULL."""
    diff = col(a).cast("double") - col(b).cast("double")
    return F.when(F.count(diff) == F.count(F.lit(1)), F.avg(diff))


def sex_code(sex: str | Column) -> Column:
    """Standard sex code: F, M or X; anything else, U included, is NULL."""
    s = F.lower(F.trim(col(sex)))
    return (F.when(s.isin("f", "female"), F.lit("F"))
            .when(s.isin("m", "male"), F.lit("M"))
            .when(s == "x", F.lit("X"))
            .otherwise(F.lit(None).cast("string")))


def whole_age(age: str | Column) -> Column:
    """True when the age is a whole, non-negative number of months."""
    age = col(age)
    return (age >= 0) & (age == F.floor(age))


def age_years(age: str | Column) -> Column:
    age = col(age)
    return F.when(whole_age(age), F.floor(age / 12).cast("int"))


def age_remainder_months(age: str | Column) -> Column:
    age = col(age)
    return F.when(whole_age(age), (age - F.floor(age / 12) * 12).cast("int"))


def age_label(age: str | Column) -> Column:
    """Age as ``years-months`` (26 months is ``2-2``), as in band labels."""
    return F.when(whole_age(age), F.concat(
        age_years(age).cast("string"), F.lit("-"), age_remainder_months(age).cast("string")))
