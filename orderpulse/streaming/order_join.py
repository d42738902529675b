"""Order lines joined to order headers as both arrive, with all deliveries kept in files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.aggregates import quantity_sum
from orderpulse.operators.joins import line_order_join
from orderpulse.streaming import sinks

TIMED_PAIRS = "ship_country string, quantity int, entry_ts timestamp, is_line boolean, paired boolean"


class OrderJoin:
    """Joins the deliveries of ``jobs.line_order_join_stream`` batch by batch, in folder ``root``.

    No time bound links a line to its header, so both are kept for the whole
    run. They lie in Parquet files, one set per batch, and need no memory
    between batches. A batch's lines meet all headers so far, and its headers
    all earlier lines. A batch looks at no later one and replaces its own
    files, so it can be retried.

    ``write(pairs, batch_id)`` stores the new pairs, by default under
    ``root/pairs``. If deliveries carry the time of their micro-batch as
    ``arrival_ts``, so do the pairs that it found.

    With ``delay_s``, lines that arrive behind the time of either side by more
    than so many seconds are left out. That time is the one known when the
    batch before was planned, as in Spark's joins with watermarks.
    """

    def __init__(self, spark: SparkSession, root: str, write: Callable[[DataFrame, int], None] | None = None, delay_s: int | None = None):
        self.spark, self.deliveries, self.pairs = spark, f"{root}/deliveries", f"{root}/pairs"
        self.write = write or sinks.snapshot_writer(self.pairs)
        self.delay_s = delay_s

    def held(self) -> tuple[DataFrame, DataFrame]:
        """All lines and all headers stored so far, with their ``batch_id``."""
        rows = self.spark.read.parquet(self.deliveries)
        return rows.where("is_line"), rows.where("not is_line")

    def _in_time(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        times = self.spark.read.parquet(self.deliveries).where(F.col("batch_id") <= batch_id - 2).groupBy("is_line").agg(F.max("entry_ts").alias("latest"))
        reached = times.agg(F.min(F.unix_millis("latest"))).first()[0]
        if reached is None:
            return deliveries
        return deliveries.where(~F.col("is_line") | (F.unix_micros("entry_ts") > (reached - 1000 * self.delay_s) * 1000))

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Join one batch of deliveries; usable as a ``foreachBatch`` function."""
        if self.delay_s is not None and batch_id >= 2:
            deliveries = self._in_time(deliveries, batch_id)
        deliveries.write.mode("overwrite").parquet(sinks.batch_folder(self.deliveries, batch_id))
        lines, headers = self.held()
        now, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        pairs = line_order_join(lines.where(now), headers.where(now | earlier)).unionByName(line_order_join(lines.where(earlier), headers.where(now)))
        if "arrival_ts" in deliveries.columns:
            stamp = self.spark.read.parquet(sinks.batch_folder(self.deliveries, batch_id)).agg(F.max("arrival_ts").alias("arrival_ts"))
            pairs = pairs.crossJoin(F.broadcast(stamp))
        self.write(pairs, batch_id)

    def timed_pairs_writer(self, out_dir: str) -> Callable[[DataFrame, int], None]:
        """A ``write`` function whose output also tells how far the time of lines and of headers has come.

        Lines without a header move time on too. The latest time of each side
        is a row of its own, which is not ``paired``.
        """
        def add_times(pairs: DataFrame, batch_id: int) -> DataFrame:
            times = self.spark.read.parquet(sinks.batch_folder(self.deliveries, batch_id)).groupBy("is_line") \
                .agg(F.max("entry_ts").alias("entry_ts")).where("entry_ts is not null").withColumn("paired", F.lit(False))
            found = pairs.select("ship_country", "quantity", "entry_ts", F.lit(True).alias("is_line"), F.lit(True).alias("paired"))
            return found.unionByName(times, allowMissingColumns=True)

        return sinks.snapshot_writer(out_dir, transform=add_times)

    def waiting_lines(self) -> DataFrame:
        """Per order, the stored lines without any header so far."""
        lines, headers = self.held()
        per_order = lines.groupBy("order_id").agg(F.count("*").alias("line_count"), quantity_sum().alias("sum_quantity"),
                                                  F.min("entry_ts").alias("oldest_entry_ts"))
        return per_order.join(headers.select("order_id"), "order_id", "left_anti")
