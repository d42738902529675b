"""Views that group orders by a value which later deliveries can change.

An order's country follows its newest header, and its size every further line.
Beside the view lies the state of each order in a keyed table. A batch reads
the state of the orders it names, takes back what they added to the view and
adds what they stand for now, so no other order is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.aggregates import quantity_sum
from orderpulse.streaming import sinks

TOTALS = ["line_count", "quantity_sum", "quantity_count"]
ORDERS_PER_RANGE = 1 << 21


def order_changes(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """What a batch tells of each order: its lines added up, and its newest header. Rows without an order id are left out."""
    found = lines.groupBy("order_id").agg(F.count("*").alias("line_count"), quantity_sum().alias("quantity_sum"),
                                          F.count("quantity").alias("quantity_count"))
    if headers is not None:
        newest = headers.groupBy("order_id").agg(F.max(F.struct("entry_ts", "input_number", "ship_country")).alias("header"))
        found = merged_orders(found.unionByName(newest, allowMissingColumns=True))
    return found.where("order_id is not null")


def merged_orders(parts: DataFrame) -> DataFrame:
    """One row per order from any number of partial ones."""
    newest = [F.max("header").alias("header")] if "header" in parts.columns else []
    return parts.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in TOTALS], *newest)


def by_country(orders: DataFrame) -> DataFrame:
    """Lines under the ship country of their order's newest header; orders without one wait."""
    return orders.where("header is not null and line_count > 0").select("header.ship_country", *TOTALS)


def by_size(orders: DataFrame) -> DataFrame:
    """One order each under its total quantity, which is null if no line has one."""
    return orders.where("line_count > 0").select(F.when(F.col("quantity_count") > 0, F.col("quantity_sum")).alias("quantity"),
                                                 F.lit(1).cast("bigint").alias("order_count"))


class OrderView:
    """The view ``grouped`` of all orders delivered so far, in folder ``root``, with one stored result per batch.

    ``grouped`` maps orders to rows of one group column and additive columns.
    Batches are applied in ascending order. Each starts from the state and
    view of the batches before it, so it can be retried at any point.
    """

    def __init__(self, spark: SparkSession, root: str, grouped: Callable[[DataFrame], DataFrame], range_size: int = ORDERS_PER_RANGE):
        self.spark, self.grouped, self.views = spark, grouped, f"{root}/view"
        self.orders = sinks.KeyedTable(spark, f"{root}/orders", range_size=range_size)

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Bring the view up to date with one batch of ``order_changes``."""
        changes = changes.persist()
        stored = self.orders.touched(changes, batch)
        before = changes.limit(0) if stored is None else stored.join(changes.select("order_id"), "order_id", "left_semi")
        after = merged_orders(before.unionByName(changes)).persist()
        gone, new = self.grouped(before), self.grouped(after)
        group, *counts = new.columns
        parts = new.unionByName(gone.select(group, *[(-F.col(c)).alias(c) for c in counts]))
        earlier = [b for b in sinks.written_batches(self.spark, self.views) if b < batch]
        if earlier:
            parts = parts.unionByName(self.spark.read.parquet(sinks.batch_folder(self.views, earlier[-1])))
        view = parts.groupBy(group).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]).where(F.col(counts[0]) > 0)
        view.write.mode("overwrite").parquet(sinks.batch_folder(self.views, batch))
        self.orders.upsert(after, batch, previous=stored)
        after.unpersist()
        changes.unpersist()

    def read(self) -> DataFrame:
        """The views after every batch, with its number as ``input_number``."""
        return self.spark.read.parquet(self.views).withColumnRenamed("batch_id", "input_number")
