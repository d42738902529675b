"""Views kept current from signed deltas instead of recomputation.

A view's stored state holds what is needed to add and subtract: for the
aggregate view a line count, a sum of present quantities and a count of
present quantities per product (so an all-null group reads as null); for the
selection view a multiplicity per distinct line. Refreshing unions the stored
state with the round's deltas and sums again, which is null-safe on the keys
and combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.schemas import LINE_VALUES

AGGREGATE_STATE = ["product_id", "line_count", "quantity_sum", "quantity_count"]


def aggregate_state(counts: DataFrame) -> DataFrame:
    """Per-product state of the ordered-item-count view from line multiplicities."""
    return counts.groupBy("product_id").agg(
        F.sum("copies").cast("bigint").alias("line_count"),
        F.sum(F.col("quantity").cast("bigint") * F.col("copies")).alias("quantity_sum"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("copies")).otherwise(0)).cast("bigint")
        .alias("quantity_count"))


def refresh_aggregate(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """State after adding lines with signed ``copies``; empty products disappear."""
    change = deltas.select(
        "product_id", F.col("copies").alias("line_count"),
        (F.col("quantity").cast("bigint") * F.col("copies")).alias("quantity_sum"),
        F.when(F.col("quantity").isNotNull(), F.col("copies")).otherwise(0).cast("bigint").alias("quantity_count"))
    merged = state.select(*AGGREGATE_STATE).unionByName(change).groupBy("product_id").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("quantity_sum").alias("quantity_sum"),
        F.sum("quantity_count").cast("bigint").alias("quantity_count"))
    return merged.where(F.col("line_count") > 0)


def aggregate_output(state: DataFrame, *keep: str) -> DataFrame:
    """The view's rows: product_id, line_count, sum_quantity (null when no quantity is present), after the ``keep`` columns."""
    return state.select(*keep, "product_id", "line_count",
                        F.when(F.col("quantity_count") > 0, F.col("quantity_sum")).alias("sum_quantity"))


def selection_state(counts: DataFrame, predicate) -> DataFrame:
    """Multiplicities of the distinct lines that satisfy ``predicate``."""
    return counts.where(predicate).select(*LINE_VALUES, "copies")


def refresh_selection(state: DataFrame, deltas: DataFrame, predicate) -> DataFrame:
    """Selection view after adding the signed deltas of lines that satisfy ``predicate``."""
    change = deltas.where(predicate).select(*LINE_VALUES, "copies")
    merged = state.select(*LINE_VALUES, "copies").unionByName(change) \
        .groupBy(*LINE_VALUES).agg(F.sum("copies").cast("bigint").alias("copies"))
    return merged.where(F.col("copies") > 0)
