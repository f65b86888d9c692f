"""Wide expressions written as SQL text.

A plan over every item of a scale holds dozens of near-identical expressions
(one aggregate, cell or label per item).  Built from ``Column`` objects, each
operator is a separate call from Python into the JVM, and for a few hundred
of them planning took longer than running the query.  One SQL expression
string is parsed in the JVM in a single call and yields the same plan.

Names and values are quoted here, so the text is safe whatever the item codes
or column names are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column name as a back-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    return "array(" + ", ".join(string_literal(v) for v in values) + ")"


def string_array(values: Sequence[str]) -> Column:
    """A literal array of strings, in order."""
    if not values:
        raise ValueError("a literal array needs at least one value")
    return F.expr(string_array_sql(values))


def string_array_map(mapping: Mapping[str, Sequence[str]]) -> Column:
    """A literal map from a string key to an array of strings."""
    if not mapping:
        raise ValueError("a literal map needs at least one key")
    pairs = ", ".join(f"{string_literal(k)}, {string_array_sql(v)}" for k, v in mapping.items())
    return F.expr(f"map({pairs})")


def struct_of(fields: Sequence[tuple[str, str]]) -> Column:
    """A struct built from ``(name, sql expression)`` pairs in one expression.

    Aggregate functions may appear inside the expressions, so a whole row of
    per-item aggregates can be one column of an ``agg``; select
    ``"<alias>.*"`` to spread it into columns.
    """
    body = ", ".join(f"{string_literal(name)}, {sql}" for name, sql in fields)
    return F.expr(f"named_struct({body})")
