"""General table operators: numeric projection, contracts, stacking, ordering and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


@dataclass(frozen=True)
class ColumnRule:
    """Declared type of a column, whether it may be NULL, and a maximum text length."""

    data_type: str
    nullable: bool = True
    max_length: int | None = None


def enforce_contract(df: DataFrame, contract: Mapping[str, ColumnRule], strict: bool = False) -> DataFrame:
    """Cast columns to their declared types and list the rules each row breaks.

    Adds ``violations`` (array of 'column:rule' texts: bad_type, not_null,
    too_long). A value that does not cast becomes NULL and counts as bad_type.
    With ``strict`` the job fails on the first broken row instead (raise_error),
    as a warehouse load with declared constraints would.
    """
    checks, casted = [], []
    for name, rule in contract.items():
        raw = F.col(name)
        typed = raw.try_cast(rule.data_type)
        casted.append(typed.alias(name))
        checks.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f"{name}:bad_type")))
        if not rule.nullable:
            checks.append(F.when(raw.isNull(), F.lit(f"{name}:not_null")))
        if rule.max_length is not None:
            checks.append(F.when(F.length(raw.cast("string")) > rule.max_length, F.lit(f"{name}:too_long")))
    violations = F.filter(F.array(*checks), lambda v: v.isNotNull()) if checks else F.array().cast("array<string>")
    others = [c for c in df.columns if c not in contract]
    out = df.select(*others, *casted, violations.alias("violations"))
    if strict:
        failure = F.raise_error(F.concat(F.lit("contract violated: "), F.array_join("violations", ", "))).cast("boolean")
        out = out.where(F.when(F.size("violations") > 0, failure).otherwise(True))
    return out


def stack_entities(frames: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Tag each entity's frame with its name in ``key`` and stack them by column name.

    Duplicates are kept; columns missing from a frame become NULL.
    """
    tagged = [df.withColumn(key, F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def ordered_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort for output only (ascending by ``keys``), as the last step of a report."""
    return df.orderBy(*keys)


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-n, so it needs no full sort."""
    return df.orderBy(*order).limit(n)
