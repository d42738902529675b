"""Fold the lines of a key into one record: summed quantity plus the first line's fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.aggregates import quantity_sum

FIRST_LINE_FIELDS = ["product_id", "unit_price", "discount"]


def first_line_key(time_col: str = "entry_ts", fields: list[str] = FIRST_LINE_FIELDS) -> Column:
    """Ordering key of the first line: least time, then least fields with nulls last."""
    parts = [F.col(time_col).alias("t")]
    for i, name in enumerate(fields):
        parts.append(F.col(name).isNull().alias(f"n{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    return F.struct(*parts)


def first_line_reduce(df: DataFrame, keys: list, time_col: str = "entry_ts",
                      fields: list[str] = FIRST_LINE_FIELDS) -> DataFrame:
    """Per ``keys``: ``quantity`` = 64-bit sum, and ``fields`` + ``time_col`` of the first line.

    ``min`` over an ordering struct is a true aggregate, so it combines
    map-side like the sum; no window sort over whole groups is needed.
    """
    out = df.groupBy(*keys).agg(quantity_sum().alias("quantity"),
                                F.min(first_line_key(time_col, fields)).alias("_first"))
    key_names = [c for c in out.columns if c not in ("quantity", "_first")]
    picks = [F.col(f"_first.v{i}").alias(name) for i, name in enumerate(fields)]
    return out.select(*key_names, "quantity", *picks, F.col("_first.t").alias(time_col))
