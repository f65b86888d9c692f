"""Build small long response tables from one pattern string per case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def long_from_patterns(spark: SparkSession, patterns: dict[str, str],
                       age: float | None = None) -> DataFrame:
    """Long responses from strings of '1', '0', or '.' for a missing answer."""
    rows = []
    for case, text in patterns.items():
        for pos, ch in enumerate(text, start=1):
            rows.append((case, age, f"i{pos:02d}", pos, None if ch == "." else int(ch)))
    return spark.createDataFrame(
        rows, "case_id string, age_months double, item string, pos int, response int")
