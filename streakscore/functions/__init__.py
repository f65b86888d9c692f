"""Column expressions: bands, labels, strict totals, correlation, recodes."""

from streakscore.functions.columns import (
    age_label,
    age_remainder_months,
    age_stratum,
    age_years,
    binary_response,
    is_hit,
    is_miss,
    mean_difference,
    name_at,
    pearson_r,
    percent,
    position_label,
    round_half_even,
    row_sum,
    sex_code,
    strict_sum,
    whole_age,
)

__all__ = [
    "age_label", "age_remainder_months", "age_stratum", "age_years", "binary_response",
    "is_hit", "is_miss", "mean_difference", "name_at", "pearson_r", "percent",
    "position_label", "round_half_even", "row_sum", "sex_code", "strict_sum", "whole_age",
]
