"""Inflation adjustment with a monthly consumer price index.

Money of month ``m`` is restated in base-month money as
``amount * (base_index / index[m])``. The base index is a scalar subquery over
the index table, so the plan stays lazy and the value is computed once on the
cluster rather than collected to the driver first. The index is one row per
month, a calendar-bounded dimension; the join with it is left to the planner,
whose size check broadcasts it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions import parse_date

# The month whose prices all money is restated in.
BASE_MONTH = "2025-02-01"


def parse_index(raw: DataFrame) -> DataFrame:
    """Index rows with ``observation_date`` parsed and ``CPIAUCSL`` as double."""
    return raw.select(
        parse_date("observation_date").alias("observation_date"),
        F.col("CPIAUCSL").cast("double").alias("CPIAUCSL"),
    )


def _base_date(base_month: str) -> Column:
    return F.lit(dt.date.fromisoformat(base_month))


def base_index(index: DataFrame, base_month: str = BASE_MONTH) -> Column:
    """The index value of ``base_month`` as a scalar column.

    The job fails when the month is missing (a NULL would silently blank all
    adjusted money) or listed twice (a subquery returning two rows is an
    error in Spark).
    """
    value = index.where(F.col("observation_date") == _base_date(base_month)).select("CPIAUCSL").scalar()
    return F.coalesce(value, F.raise_error(F.lit(f"no price index for base month {base_month}")).cast("double"))


def lookup_base_index(index: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """One row ``(base_date, base_index)``; fails unless exactly one index row matches."""
    matched = index.where(F.col("observation_date") == _base_date(base_month)).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("CPIAUCSL").alias("_value")
    )
    message = F.concat(
        F.lit(f"expected one price index row for {base_month}, found "), F.col("_rows").cast("string")
    )
    return matched.select(
        _base_date(base_month).alias("base_date"),
        F.when(F.col("_rows") != 1, F.raise_error(message)).otherwise(F.col("_value")).alias("base_index"),
    )


def inflation_factors(index: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Per parsed month: the multiplier into base-month money (NULL for a zero index)."""
    return index.where(F.col("observation_date").isNotNull()).select(
        "observation_date",
        "CPIAUCSL",
        F.try_divide(base_index(index, base_month), F.col("CPIAUCSL")).alias("factor"),
    )


def with_factors(index: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Index rows with ``factor = base_index / CPIAUCSL`` (NULL for a zero index).

    The factor is computed once per month on the small index table; the
    base-index subquery therefore runs once, not once per curated column.
    """
    return index.withColumn("factor", F.try_divide(base_index(index, base_month), F.col("CPIAUCSL")))


def join_monthly_index(df: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the index of each row's ``release_month``; rows without one drop."""
    return df.join(index, F.col("release_month") == F.col("observation_date"), "inner")


def adjust_inflation(df: DataFrame, factor: Column | None = None) -> DataFrame:
    """Add ``budget_adjusted_cpi`` and ``revenue_adjusted_cpi``, unrounded.

    Computed as ``amount * (base / CPIAUCSL)`` in that order; a NULL operand
    or a zero index gives NULL. ``factor`` defaults to the ``factor`` column
    that :func:`with_factors` attaches to the index.
    """
    factor = F.col("factor") if factor is None else factor
    return df.withColumns(
        {
            "budget_adjusted_cpi": F.col("budget") * factor,
            "revenue_adjusted_cpi": F.col("revenue") * factor,
        }
    )
