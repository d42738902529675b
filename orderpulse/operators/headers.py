"""Merge repeated and revised order-header deliveries into one current row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "order_id", order: tuple[str, ...] = ("entry_ts", "input_number"),
                  columns: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` values per ``key``.

    Rows tied on ``order`` are further ordered by their remaining values, so
    the winner is the same whatever order deliveries are merged in. ``max``
    over the ordering struct combines map-side, so repeated deliveries of one
    order shrink before the shuffle. The merge is idempotent, which makes it
    safe for upserts and retries.
    """
    columns = columns or df.columns
    payload = [c for c in columns if c != key]
    rest = [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *rest)).alias("_best")
    picks = []
    for c in payload:
        picks.append(F.col(f"_best._o{order.index(c)}").alias(c) if c in order else F.col(f"_best.{c}").alias(c))
    return df.groupBy(key).agg(best).select(key, *picks)
