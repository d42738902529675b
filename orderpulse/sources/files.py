"""Order data as files: headerless CSV, header-dialect text and plain text lines.

Writers split output into one folder per delivery batch with a single
distributed write (``partitionBy``), so staging a table for a stream costs one
pass over it. Readers always pass the fixed schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.format import CSV_TIMESTAMP_FORMAT, csv_line, header_line
from orderpulse.schemas import ORDER_HEADER_FIELDS, ORDER_LINES

CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
}


def write_text_by_batch(df: DataFrame, value: F.Column, path: str, batch_col: str = "input_number",
                        folder_col: str = "batch", max_records_per_file: int | None = None) -> None:
    """Write one text line per row into ``path/<folder_col>=<batch>/`` folders.

    ``folder_col`` is a copy of ``batch_col``, so the batch number also stays
    inside each line where the format carries it.
    """
    writer = df.select(value.alias("value"), F.col(batch_col).alias(folder_col)) \
        .write.mode("errorifexists").partitionBy(folder_col)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(path)


def write_line_csv_by_batch(lines: DataFrame, path: str, batch_col: str = "input_number") -> None:
    """Order lines as headerless seven-field CSV, one folder per delivery batch."""
    write_text_by_batch(lines, csv_line(ORDER_LINES), path, batch_col)


def write_header_text_by_batch(headers: DataFrame, path: str, batch_col: str = "input_number") -> None:
    """Order headers in the quoted comma-and-space dialect, one folder per delivery batch."""
    write_text_by_batch(headers, header_line(ORDER_HEADER_FIELDS), path, batch_col)


def read_line_csv(spark: SparkSession, path: str, schema: T.StructType = ORDER_LINES) -> DataFrame:
    """Read headerless order-line CSV (every file below ``path``) with the fixed schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("recursiveFileLookup", "true").csv(path)


def stream_line_csv(spark: SparkSession, path: str, schema: T.StructType = ORDER_LINES,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``path`` for new order-line CSV files; a streaming DataFrame with the fixed schema."""
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line; only a line feed ends a line, a trailing CR is dropped."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return raw.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``path`` for new text files: ``value`` (trailing CR dropped) and the file's full path."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(path)
    return raw.select(F.regexp_replace("value", r"\r\z", "").alias("value"),
                      F.col("_metadata.file_path").alias("file_path"))


def declare_file_table(spark: SparkSession, name: str, schema: T.StructType, path: str, fmt: str = "csv",
                       options: dict | None = None) -> None:
    """Declare catalog table ``name`` over the files in ``path`` (an external table).

    An existing external table of that name is redeclared; dropping an external
    table leaves its files alone. A managed table of that name is refused.
    """
    from orderpulse.schemas import ddl

    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").first()
        if kind is not None and kind["data_type"].upper() != "EXTERNAL":
            raise ValueError(f"table {name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    opts = {"path": path, **(options or {})}
    rendered = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING {fmt} OPTIONS ({rendered})")
