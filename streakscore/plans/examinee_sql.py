"""DuckDB SQL stating what the register and catalogue reports return."""

AGE_STRATA_SQL = """
SELECT case_id, age_months,
       CASE WHEN age_months <= 23 THEN '0-0 to 1-11'
            WHEN age_months >= 24 AND age_months <= 47 THEN '2-0 to 3-11'
            WHEN age_months >= 48 AND age_months <= 71 THEN '4-0 to 5-11'
            WHEN age_months >= 72 AND age_months <= 258 THEN '6-0+' END AS stratum
FROM examinees
"""

CONDITIONAL_RECODE_SQL = """
SELECT case_id, sex,
       CASE lower(trim(sex)) WHEN 'f' THEN 'F' WHEN 'female' THEN 'F' WHEN 'm' THEN 'M'
                             WHEN 'male' THEN 'M' WHEN 'x' THEN 'X' END AS sex_code
FROM examinees
"""

RANGE_PREDICATE_SQL = """
SELECT case_id, age_months, age_months >= 0 AND age_months <= 258 AS in_range FROM examinees
"""

SCALAR_EXPRESSIONS_SQL = """
WITH w AS (
  SELECT case_id, CASE WHEN age_months >= 0 AND age_months = floor(age_months)
                       THEN age_months::BIGINT END AS a
  FROM examinees)
SELECT case_id, (a // 12)::INT AS years, (a % 12)::INT AS months,
       (a // 12)::VARCHAR || '-' || (a % 12)::VARCHAR AS age_label
FROM w
"""

ITEM_LABELS_SQL = """
SELECT scale, item, pos::INT AS pos, 'i' || CASE WHEN pos < 10 THEN '0' ELSE '' END || pos::VARCHAR AS label
FROM item_catalog
"""

ORACLES = {
    "age_strata": AGE_STRATA_SQL,
    "conditional_recode": CONDITIONAL_RECODE_SQL,
    "range_predicate": RANGE_PREDICATE_SQL,
    "scalar_expressions": SCALAR_EXPRESSIONS_SQL,
    "item_labels": ITEM_LABELS_SQL,
}
