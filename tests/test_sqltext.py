"""SQL text helpers quote any column name or string value safely."""

from __future__ import annotations

from pyspark.sql import functions as F

from streakscore.functions import age_stratum, row_sum
from streakscore.functions.sqltext import ident, string_array, string_array_map, struct_of


def test_awkward_names_and_values_round_trip(spark):
    # Made-up column names and values with quotes, back-quotes and backslashes.
    df = spark.createDataFrame([(1, 2)], "`we``ird` int, `it's` int")
    names = ["a'b", "c\\d", "e`f", "plain"]
    out = df.select(
        string_array(names).alias("names"),
        string_array_map({"k'1": ["x`y", "z\\"]}).alias("m"),
        F.expr(ident("we`ird") + " + " + ident("it's")).alias("total"),
        struct_of([("odd name", f"{ident('we`ird')} * 10")]).alias("s"),
        row_sum(["we`ird", "it's"]).alias("row"),
    ).first()
    assert out.names == names
    assert out.m == {"k'1": ["x`y", "z\\"]}
    assert (out.total, out.s["odd name"], out.row) == (3, 10, 3)


def test_age_bands_from_text_and_from_columns_agree(spark):
    ages = [None, -1.0, 0.0, 23.0, 23.5, 24.0, 47.0, 48.0, 71.0, 71.5, 72.0, 258.0, 258.5]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    rows = df.select(age_stratum("age").alias("text"), age_stratum(F.col("age")).alias("cols")).collect()
    assert [r.text for r in rows] == [r.cols for r in rows]
    assert [r.text for r in rows] == [None, "0-0 to 1-11", "0-0 to 1-11", "0-0 to 1-11", None,
                                      "2-0 to 3-11", "2-0 to 3-11", "4-0 to 5-11", "4-0 to 5-11",
                                      None, "6-0+", "6-0+", None]
