"""Column expressions shared by the operators: parsing, formatting and safe arithmetic.

All of them are built from ``pyspark.sql.functions`` so they stay inside the JVM
and whole-stage code generation.
"""

from marketlens.functions.parsing import (
    file_stem_symbol,
    lower_each,
    parse_amount,
    parse_dashed_date,
    parse_first_date,
    parse_load_timestamp,
    parse_number,
    parse_percent,
    parse_volume,
    utc_date_of_epoch,
)
from marketlens.functions.formatting import fixed_point_text, percent_text, round_half_even_binary
from marketlens.functions.arith import nan_to_null, safe_div, sign_int

__all__ = [
    "file_stem_symbol",
    "lower_each",
    "parse_amount",
    "parse_dashed_date",
    "parse_first_date",
    "parse_load_timestamp",
    "parse_number",
    "parse_percent",
    "parse_volume",
    "utc_date_of_epoch",
    "fixed_point_text",
    "percent_text",
    "round_half_even_binary",
    "nan_to_null",
    "safe_div",
    "sign_int",
]
