"""Column-expression helpers: text cleaning, date parsing, exact rounding and labels.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation and never call into Python.
"""

from renewlens.functions.dates import (
    last_day_of_prior_month,
    maturity_limit,
    month_label,
    parse_dmy,
    parse_mdy,
    parse_mdyy,
)
from renewlens.functions.numbers import percent_label, round_half_even_tenths, tenths_to_double
from renewlens.functions.text import clean_text, is_digit_id, not_in_keep_null

__all__ = [
    "clean_text",
    "is_digit_id",
    "last_day_of_prior_month",
    "maturity_limit",
    "month_label",
    "not_in_keep_null",
    "parse_dmy",
    "parse_mdy",
    "parse_mdyy",
    "percent_label",
    "round_half_even_tenths",
    "tenths_to_double",
]
