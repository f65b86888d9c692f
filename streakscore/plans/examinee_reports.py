"""Reports on the examinee register and the item catalogue.

These are row-wise projections: no shuffle, and the Parquet scan reads only
the columns each report names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakscore.config import AGE, CASE, DEFAULT_CONFIG, POS, STRATUM
from streakscore.functions import age_label, age_remainder_months, age_stratum, age_years
from streakscore.functions import position_label, sex_code
from streakscore.plans.inputs import table


def _examinees(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "examinees")


def age_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Each examinee's norm age band; NULL for missing or out-of-band ages."""
    ex = _examinees(spark, folder)
    return ex.select(CASE, AGE, age_stratum(AGE, DEFAULT_CONFIG.bands).alias(STRATUM))


def conditional_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded sex as stored and as a standard code (F, M, X or NULL)."""
    ex = _examinees(spark, folder)
    return ex.select(CASE, "sex", sex_code("sex").alias("sex_code"))


def range_predicate(spark: SparkSession, folder: str, lo: float = 0, hi: float = 258) -> DataFrame:
    """Whether each recorded age lies in the normed range, bounds included."""
    ex = _examinees(spark, folder)
    return ex.select(CASE, AGE, F.col(AGE).between(lo, hi).alias("in_range"))


def scalar_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Age as whole years and remaining months, and as a ``years-months`` label."""
    ex = _examinees(spark, folder)
    return ex.select(CASE, age_years(AGE).alias("years"),
                     age_remainder_months(AGE).alias("months"), age_label(AGE).alias("age_label"))


def item_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued item with its position label (i01, i37, i100)."""
    cat = table(spark, folder, "item_catalog")
    return cat.select("scale", "item", F.col(POS).cast("int").alias(POS),
                      position_label(POS).alias("label"))
