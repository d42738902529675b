"""Joins of order lines to order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.windows import time_window, window_bounds
from orderpulse.operators.aggregates import quantity_sum
from orderpulse.operators.headers import latest_by_key

JOINED_COLUMNS = ["order_id", "ship_country", "employee_id", "quantity", "entry_ts"]


def line_order_join(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each line paired with every header row of its order; headerless lines drop out.

    Works on batch and streaming inputs (a symmetric hash join for two streams).
    """
    h = headers.select("order_id", "ship_country", "employee_id")
    l = lines.select("order_id", "quantity", "entry_ts")
    return l.join(h, "order_id", "inner").select(*JOINED_COLUMNS)


def country_totals_current(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Line count and quantity per ship country, each line against its order's current header.

    Lines are first reduced to one row per order, and headers to the current
    one per order, so the join is one-to-one on order_id and both sides arrive
    hash-partitioned by it. The final per-country sum combines map-side, so a
    country holding most orders does not overload one task.
    """
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), quantity_sum().alias("q"))
    current = latest_by_key(headers.select("order_id", "ship_country", "entry_ts", "input_number"),
                            columns=["order_id", "ship_country"])
    return per_order.join(current, "order_id") \
        .groupBy("ship_country").agg(F.sum("n").alias("line_count"), F.sum("q").alias("sum_quantity"))


def country_window_totals(lines: DataFrame, headers: DataFrame, size: str = "30 seconds",
                          slide: str = "15 seconds") -> DataFrame:
    """Quantity per (ship country, sliding window) over every line-header pair.

    Equivalent to joining lines to headers and grouping, but lines are first
    summed per (order, window) and headers counted per (order, country), so
    the join sees one row per order and window rather than one per line, and
    a repeated header multiplies a subtotal instead of duplicating lines.
    """
    per_window = lines.select("order_id", "quantity", time_window("entry_ts", size, slide).alias("window")) \
        .groupBy("order_id", "window").agg(quantity_sum().alias("q"))
    per_country = headers.groupBy("order_id", "ship_country").agg(F.count(F.lit(1)).alias("k"))
    return per_window.join(per_country, "order_id") \
        .groupBy("ship_country", "window").agg(F.sum(F.col("q") * F.col("k")).alias("sum_quantity")) \
        .select("ship_country", *window_bounds(), "sum_quantity")


def country_window_losses(lines: DataFrame, headers: DataFrame, late_at: DataFrame, size: str = "30 seconds",
                          slide: str = "15 seconds") -> DataFrame:
    """Country windows that lost line-header pairs to lateness, with their total as published and in full.

    A pair appears with the later delivery of its two rows. ``late_at`` gives
    for each delivery batch (``input_number``) the time at or before which
    windows were closed by then; null if none was. Lines are summed per order,
    window and batch first, and headers counted, so the join sees subtotals.
    """
    per_window = lines.select("order_id", "input_number", "quantity", time_window("entry_ts", size, slide).alias("window")) \
        .groupBy("order_id", "input_number", "window").agg(F.count("*").alias("n"), quantity_sum().alias("q"))
    per_country = headers.groupBy("order_id", "ship_country", F.col("input_number").alias("header_batch")).agg(F.count("*").alias("k"))
    pairs = per_window.join(per_country, "order_id") \
        .groupBy("ship_country", "window", F.greatest("input_number", "header_batch").alias("input_number")) \
        .agg(F.sum(F.col("n") * F.col("k")).alias("pairs"), F.sum(F.col("q") * F.col("k")).alias("q"))
    late = F.coalesce(F.col("window.end") <= F.col("late_at"), F.lit(False))
    return pairs.join(late_at, "input_number").groupBy("ship_country", "window").agg(
        F.coalesce(F.sum(F.when(late, F.col("pairs"))), F.lit(0)).alias("dropped_pairs"),
        F.sum(F.when(~late, F.col("q"))).alias("published_quantity"), F.sum("q").alias("full_quantity")) \
        .where("dropped_pairs > 0").select("ship_country", *window_bounds(), "dropped_pairs", "published_quantity", "full_quantity")


def orphan_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders with lines but no header: line count and quantity per such order."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"),
                                              quantity_sum().alias("sum_quantity"))
    known = headers.select("order_id").distinct()
    return per_order.join(known, "order_id", "left_anti")
