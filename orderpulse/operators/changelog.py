"""Running totals of a key over ordered delivery batches, as upserts or a changelog.

An order's total after batch b covers its lines in batches <= b. Lines are
first summed per (order, batch), so each order keeps at most one row per
batch before the window functions run, however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.aggregates import quantity_sum

CHANGE_TYPE = "array<struct<op:string,quantity:bigint>>"


def running_totals(lines: DataFrame, key: str = "order_id", batch: str = "input_number") -> DataFrame:
    """Per (key, batch with lines): ``total`` after the batch, the ``previous`` total and ``seq``."""
    per_batch = lines.groupBy(key, batch).agg(quantity_sum().alias("s"), F.count("quantity").alias("c"))
    ordered = Window.partitionBy(key).orderBy(batch)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_batch.select(key, batch, F.when(F.sum("c").over(upto) > 0, F.sum("s").over(upto)).alias("total"),
                              F.row_number().over(ordered).alias("seq"))
    return totals.withColumn("previous", F.lag("total").over(ordered))


def _changed():
    return (F.col("seq") == 1) | ~F.col("total").eqNullSafe(F.col("previous"))


def total_upserts(lines: DataFrame, key: str = "order_id", batch: str = "input_number") -> DataFrame:
    """One row per (key, batch) whose total is new or differs from the previous batch's."""
    return running_totals(lines, key, batch).where(_changed()).select(key, batch, F.col("total").alias("quantity"))


def total_changelog(lines: DataFrame, key: str = "order_id", batch: str = "input_number") -> DataFrame:
    """``+I`` for a key's first total, then a ``-U``/``+U`` pair whenever the total changes."""
    t = running_totals(lines, key, batch)
    first = F.array(F.struct(F.lit("+I").alias("op"), F.col("total").alias("quantity")))
    pair = F.array(F.struct(F.lit("-U").alias("op"), F.col("previous").alias("quantity")),
                   F.struct(F.lit("+U").alias("op"), F.col("total").alias("quantity")))
    rows = F.when(F.col("seq") == 1, first).otherwise(pair).cast(CHANGE_TYPE)
    return t.where(_changed()).select(key, batch, F.inline(rows)).select(key, batch, "op", "quantity")
