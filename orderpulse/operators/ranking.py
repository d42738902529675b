"""Top-k, smallest keys and dense 1-based positions without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.session import shared_root


def smallest_distinct(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-null values of an integer column (all if fewer).

    Each partition first keeps only its own ``n`` smallest distinct values, so
    only ``partitions * n`` values reach the final distinct and top-n step
    instead of every id in the table; heavy repetition of one id costs nothing
    extra.
    """

    def keep_smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.empty(0, dtype=np.int64)
        for pdf in batches:
            values = pdf[col].dropna().to_numpy(dtype=np.int64)
            if values.size:
                best = np.unique(np.concatenate([best, values]))[:n]
        yield pd.DataFrame({col: best})

    candidates = df.select(F.col(col).cast("bigint").alias(col)).where(F.col(col).isNotNull()) \
        .mapInPandas(keep_smallest, f"{col} bigint")
    return candidates.distinct().orderBy(col).limit(n)


def top_k(df: DataFrame, order: list[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based positions.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of
    at most ``partitions * k`` rows; numbering those k rows is bounded work.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


def with_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number every row 1..N in ``order`` without moving all rows into one task.

    The rows are range-partitioned and sorted, each row takes its index inside
    its partition, the sorted rows are checkpointed so that partitioning is
    fixed, and a prefix sum over per-partition counts (one row per partition,
    broadcast) turns local indexes into global positions.
    """
    ordered = df.orderBy(*order) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_row", F.monotonically_increasing_id())
    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return ordered.join(F.broadcast(offsets), "_part") \
        .withColumn(position_col, F.col("_offset") + local_index + 1) \
        .drop("_part", "_row", "_offset")
