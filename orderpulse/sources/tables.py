"""Read the stored Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_records")


def line_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_text")


def order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_text")


def line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_changes")
