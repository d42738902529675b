"""File and catalog sources and sinks for order data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.format import TEXT_FILE_MAX_BYTES, lines_per_file, total_line
from orderpulse.operators.aggregates import quantity_sum, totals_by
from orderpulse.schemas import LINE_COLUMNS, ORDER_LINES
from orderpulse.session import run_folder, utc_job
from orderpulse.sources import files, tables

LINES_TABLE = "order_lines_csv"
MAX_FILE_BYTES = TEXT_FILE_MAX_BYTES


@utc_job
def line_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A catalog table declared over a folder of headerless order-line CSV, queried by SQL."""
    run = run_folder(spark, "line_csv_table")
    files.write_line_csv_by_batch(tables.order_lines(spark, data_dir), f"{run}/order_lines")
    files.declare_file_table(spark, LINES_TABLE, ORDER_LINES, f"{run}/order_lines", "csv",
                             {**files.CSV_OPTIONS, "recursiveFileLookup": "true"})
    return spark.sql(f"SELECT {', '.join(LINE_COLUMNS)} FROM {LINES_TABLE}")


@utc_job
def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text staged as files of lines in receipt order, read back as a table of lines."""
    run = run_folder(spark, "text_file_lines")
    tables.line_text(spark, data_dir).orderBy("line_id").select("value").write.text(f"{run}/lines")
    return files.read_text_lines(spark, f"{run}/lines")


@utc_job
def line_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines written one folder per delivery batch, read back with the batch from the folder name."""
    run = run_folder(spark, "line_partitioned_sink")
    tables.order_lines(spark, data_dir).write.partitionBy("input_number").parquet(f"{run}/order_lines")
    back = spark.read.parquet(f"{run}/order_lines")
    return back.select(*[F.col(c).cast("int") if c == "input_number" else F.col(c) for c in LINE_COLUMNS])


@utc_job
def order_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines exported as headerless CSV, one folder per batch; per-batch counts read back."""
    run = run_folder(spark, "order_batch_export")
    files.write_line_csv_by_batch(tables.order_lines(spark, data_dir), f"{run}/export")
    back = files.read_line_csv(spark, f"{run}/export")
    return back.groupBy("input_number").agg(F.count(F.lit(1)).alias("line_count"),
                                            quantity_sum().alias("sum_quantity"))


@utc_job
def order_header_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers exported in the quoted dialect, one file set per batch; per-batch counts read back."""
    run = run_folder(spark, "order_header_export")
    files.write_header_text_by_batch(tables.order_records(spark, data_dir), f"{run}/export")
    back = spark.read.text(f"{run}/export")
    # The order id is the first, bare field; reading it alone also counts lines
    # whose other fields (a missing freight, say) the strict parser would reject.
    order_id = F.regexp_extract("value", r"^\s*([+-]?[0-9]+)\s*,", 1).try_cast("bigint")
    return back.groupBy(F.col("batch").cast("int").alias("input_number")).agg(
        F.count(F.lit(1)).alias("line_count"), F.countDistinct(order_id).alias("distinct_orders"))


@utc_job
def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by(tables.order_lines(spark, data_dir), ["order_id"], "quantity")


def write_total_lines(totals: DataFrame, path: str, max_file_bytes: int = MAX_FILE_BYTES) -> None:
    """``order_id,quantity`` UTF-8 lines in text files of at most ``max_file_bytes``."""
    per_file = lines_per_file(max_file_bytes)
    totals.select(total_line(F.col("order_id"), F.col("quantity")).alias("value")) \
        .write.option("maxRecordsPerFile", per_file).text(path)


def read_total_lines(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split("value", ",")
    return spark.read.text(path).select(F.get(parts, 0).cast("bigint").alias("order_id"),
                                        F.get(parts, 1).try_cast("bigint").alias("quantity"),
                                        F.col("value").alias("line"))


@utc_job
def order_total_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order totals written as size-capped text files of ``order_id,quantity`` lines."""
    run = run_folder(spark, "order_total_text_files")
    write_total_lines(order_totals(spark, data_dir), f"{run}/totals")
    return read_total_lines(spark, f"{run}/totals")


@utc_job
def order_total_text_snapshot(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per-order totals written once into a new folder named ``output_<time of writing>``."""
    base = base or run_folder(spark, "order_total_text_snapshot")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{base}/output_{stamp}"
    order_totals(spark, data_dir).select(total_line(F.col("order_id"), F.col("quantity")).alias("value")) \
        .write.mode("errorifexists").text(path)
    return read_total_lines(spark, path)


HOP_SOURCE = "order_lines_hop_source"
HOP_RESULT = "large_line_hop_max_result"


@utc_job
def large_line_hop_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest discount, batch and entry time per line key in 2-minute windows every minute, for large lines.

    The lines are declared as a catalog table over CSV files and the result is
    inserted into a declared result table, all in SQL.
    """
    run = run_folder(spark, "large_line_hop_max")
    files.write_line_csv_by_batch(tables.order_lines(spark, data_dir), f"{run}/order_lines")
    files.declare_file_table(spark, HOP_SOURCE, ORDER_LINES, f"{run}/order_lines", "csv",
                             {**files.CSV_OPTIONS, "recursiveFileLookup": "true"})
    from pyspark.sql import types as T
    result = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType())] + ORDER_LINES.fields)
    files.declare_file_table(spark, HOP_RESULT, result, f"{run}/result", "parquet")
    spark.sql(f"""
        INSERT INTO {HOP_RESULT}
        SELECT w.start, w.end, order_id, product_id, unit_price, quantity,
               max(discount), max(input_number), max(entry_ts)
        FROM (SELECT *, window(entry_ts, '2 minutes', '1 minute') AS w FROM {HOP_SOURCE} WHERE quantity > 35)
        GROUP BY w, order_id, product_id, unit_price, quantity
    """)
    return spark.table(HOP_RESULT)


# --- SQL statements of the results -------------------------------------------------------------------

LINE_CSV_TABLE_SQL = "SELECT * FROM order_lines"
TEXT_FILE_LINES_SQL = "SELECT regexp_replace(value, '\\r$', '') AS value FROM line_text"
LINE_PARTITIONED_SINK_SQL = "SELECT * FROM order_lines"
ORDER_BATCH_EXPORT_SQL = """
SELECT input_number, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines GROUP BY input_number
"""
ORDER_HEADER_EXPORT_SQL = """
SELECT input_number, count(*) AS line_count, count(DISTINCT order_id) AS distinct_orders
FROM order_records GROUP BY input_number
"""
ORDER_TOTAL_LINES_SQL = """
WITH t AS (SELECT order_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM order_lines GROUP BY order_id)
SELECT order_id, quantity, concat(order_id, ',', coalesce(CAST(quantity AS VARCHAR), '')) AS line FROM t
"""
LARGE_LINE_HOP_MAX_SQL = """
SELECT make_timestamp((epoch_us(entry_ts) // 60000000 - k) * 60000000) AS window_start,
       make_timestamp((epoch_us(entry_ts) // 60000000 - k) * 60000000 + 120000000) AS window_end,
       order_id, product_id, unit_price, quantity, max(discount) AS discount, max(input_number) AS input_number,
       max(entry_ts) AS entry_ts
FROM order_lines, range(0, 2) AS r(k) WHERE quantity > 35 GROUP BY ALL
"""
