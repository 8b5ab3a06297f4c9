"""Arithmetic that yields NULL instead of errors or infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.util import as_col


def safe_div(num, den) -> Column:
    """num / den as double; NULL when either is NULL or den is zero."""
    n, d = as_col(num).cast("double"), as_col(den).cast("double")
    return F.when(d != 0, F.try_divide(n, d))


def nan_to_null(value) -> Column:
    """Turn a NaN double into NULL."""
    c = as_col(value)
    return F.when(~F.isnan(c), c)


def sign_int(value) -> Column:
    """-1, 0 or 1 as int; NULL for NULL."""
    return F.signum(as_col(value)).cast("int")
