"""How many orders contain each two products, kept current as order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.streaming import sinks

ORDERS_PER_RANGE = 1 << 21


class ProductPairs:
    """Counts of orders per product pair in folder ``root``, with one stored result per batch.

    The products of each order are kept in a keyed table. A batch looks up the
    orders it names, and pairs only products that are new to an order: with
    those it had, and with each other. Repeated lines bring nothing new. A
    batch starts from what the batches before it left, so it can be retried.
    """

    def __init__(self, spark: SparkSession, root: str, range_size: int = ORDERS_PER_RANGE):
        self.spark, self.counts = spark, f"{root}/counts"
        self.held = sinks.KeyedTable(spark, f"{root}/held", range_size=range_size, spread=("product_id",))

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Count one batch of lines; usable as a ``foreachBatch`` function."""
        named = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct().persist()
        stored = self.held.touched(named, batch_id)
        stored = named.limit(0) if stored is None else stored
        new = named.join(stored, ["order_id", "product_id"], "left_anti").persist()
        known = stored.withColumn("fresh", F.lit(False)).unionByName(new.withColumn("fresh", F.lit(True)))
        other = known.select("order_id", F.col("product_id").alias("other"), "fresh")
        met = new.join(other, "order_id").where("product_id < other or (not fresh and product_id > other)")
        found = met.groupBy(F.least("product_id", "other").alias("product_a"), F.greatest("product_id", "other").alias("product_b")) \
            .agg(F.count("*").alias("order_count"))
        if any(b < batch_id for b in sinks.written_batches(self.spark, self.counts)):
            earlier = sinks.latest_snapshot(self.spark, self.counts, before=batch_id)
            found = found.unionByName(earlier).groupBy("product_a", "product_b").agg(F.sum("order_count").alias("order_count"))
        found.write.mode("overwrite").parquet(sinks.batch_folder(self.counts, batch_id))
        self.held.replace(known.drop("fresh"), batch_id)
        new.unpersist()
        named.unpersist()

    def read(self) -> DataFrame:
        """The counts after the latest batch."""
        return sinks.latest_snapshot(self.spark, self.counts)
