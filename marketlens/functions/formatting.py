"""Fixed-point rendering that rounds the exact binary value of a double.

Java's DecimalFormat (behind ``format_number`` with a pattern) rounds the exact
binary value half-to-even, the same rule as Python's ``round`` and C's printf:
2.675 gives 2.67 and 0.125 gives 0.12. ``round``/``bround`` on a double would
first go through the shortest decimal form and give 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.util import as_col


def _pattern(decimals: int) -> str:
    return "0." + "0" * decimals if decimals > 0 else "0"


def fixed_point_text(value, decimals: int = 6) -> Column:
    """Text with an optional '-', no grouping and exactly ``decimals`` decimals."""
    return F.call_function("format_number", as_col(value), F.lit(_pattern(decimals)))


def percent_text(value, decimals: int = 2) -> Column:
    """Text such as '-0.82%'."""
    return F.concat(fixed_point_text(value, decimals), F.lit("%"))


def round_half_even_binary(value, decimals: int = 2) -> Column:
    """A double rounded from its exact binary value, ties to even."""
    return fixed_point_text(value, decimals).cast("double")
