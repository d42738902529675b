"""Grouped totals over order lines.

Sums of quantity are 64-bit: Spark's ``sum`` of an INT column is BIGINT, and
bulk lines push totals past 32 bits. Nulls are skipped and an all-null group
sums to null. Grouping treats a null key as its own group. All of these are
hash aggregates with a map-side partial step, so a hot key (one product holds
a tenth of all lines) is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantity_sum(col: str = "quantity") -> Column:
    return F.sum(F.col(col).cast("bigint"))


def totals_by(df: DataFrame, keys: list[str], name: str = "sum_quantity") -> DataFrame:
    """64-bit quantity total per ``keys``."""
    return df.groupBy(*keys).agg(quantity_sum().alias(name))


def count_and_total_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Line count (every row) and quantity total per ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"), quantity_sum().alias("sum_quantity"))


def count_present_by(df: DataFrame, key: str, value: str, name: str = "cnt") -> DataFrame:
    """Number of rows per ``key`` whose ``value`` is not null (0 when all are null)."""
    return df.groupBy(key).agg(F.count(value).alias(name))


def max_value(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row with the greatest ``col``; null for an empty input."""
    return df.agg(F.max(col).alias(name))


def large_lines(df: DataFrame, threshold: int = 35) -> DataFrame:
    """Lines with quantity strictly above ``threshold``; null quantities fail."""
    return df.where(F.col("quantity") > threshold)
