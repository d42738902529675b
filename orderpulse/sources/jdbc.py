"""Relational-database exchange: parallel range-split reads and batched appends.

Reads are split into ``num_partitions`` ranges of an integer column, one
query per range, so executors read in parallel; the bounds come from one
``min``/``max`` query run in the database. Appends go through batched
``INSERT`` statements and never replace existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed inside the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def read_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel, one range of ``column`` per partition.

    Spark's first and last ranges are open-ended and a null ``column`` lands in
    the first, so every row is read exactly once whatever the bounds.
    """
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, num_partitions), properties=properties or {})


def append_rows(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None,
                column_types: str | None = None) -> None:
    """Append ``df`` to ``table`` with batched inserts (each task writes its own partition)."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
