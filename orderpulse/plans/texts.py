"""Parsing jobs for raw order text, with quarantine tables for lines that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.parse import (DATE_PATTERN, DECIMAL_PATTERN, HEADER_LINE_PATTERN, INTEGER_PATTERN,
                                        batch_number_from_file, parse_headers, parse_lines)
from orderpulse.operators.headers import latest_by_key
from orderpulse.schemas import HEADER_FIELD_NAMES
from orderpulse.session import run_folder, utc_job
from orderpulse.sources import tables


@utc_job
def line_text_parse(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Raw order-line text as typed columns plus ``valid``; ``strict`` fails on the first bad line."""
    return parse_lines(tables.line_text(spark, data_dir), strict=strict)


def _line_field_sql(i: int) -> str:
    return f"regexp_replace(coalesce(p[{i}], ''), '^\\s+|\\s+$', '', 'g')"


_LINE_CHECKS = [
    ("order_id", "BIGINT", INTEGER_PATTERN),
    ("product_id", "INTEGER", INTEGER_PATTERN),
    ("unit_price", "FLOAT", DECIMAL_PATTERN),
    ("quantity", "INTEGER", INTEGER_PATTERN),
    ("discount", "FLOAT", DECIMAL_PATTERN),
]
_typed = ",\n  ".join(
    f"CASE WHEN regexp_full_match({_line_field_sql(i + 1)}, '{pat}') "
    f"THEN TRY_CAST({_line_field_sql(i + 1)} AS {t}) END AS {name}"
    for i, (name, t, pat) in enumerate(_LINE_CHECKS))
_all_present = " AND ".join(f"{name} IS NOT NULL" for name, _, _ in _LINE_CHECKS)
_PARSED_LINES_SQL = f"""
WITH s AS (SELECT line_id, input_number, received_ts, value, string_split(value, ',') AS p FROM line_text),
t AS (SELECT line_id, input_number, received_ts, value, len(p) >= 5 AS enough,
  {_typed}
  FROM s),
v AS (SELECT *, coalesce(enough AND {_all_present}, false) AS valid FROM t)
"""
LINE_TEXT_PARSE_SQL = _PARSED_LINES_SQL + "SELECT line_id, " + ", ".join(
    f"CASE WHEN valid THEN {name} END AS {name}" for name, _, _ in _LINE_CHECKS) + ", valid FROM v"


@utc_job
def invalid_line_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw order-line text that cannot be parsed, kept verbatim with its batch."""
    raw = tables.line_text(spark, data_dir)
    flagged = parse_lines(raw, keep=("line_id", "input_number", "value"))
    rejected = flagged.where(~F.col("valid")).select("line_id", "input_number", "value")
    path = f"{run_folder(spark, 'line_text_quarantine')}/rejected_lines"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


INVALID_LINE_TEXT_SQL = _PARSED_LINES_SQL + "SELECT line_id, input_number, value FROM v WHERE NOT valid"


@utc_job
def parse_order_text(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Typed order headers from the raw order files, and the path of their quarantine table."""
    raw = tables.order_text(spark, data_dir)
    parsed = parse_headers(raw, keep=("line_id", "file_name", "value"))
    quarantine = f"{run_folder(spark, 'order_text_quarantine')}/rejected_headers"
    parsed.where(~F.col("valid")).select("line_id", "file_name", "value").write.parquet(quarantine)
    valid = parsed.where("valid").select(
        "line_id", *HEADER_FIELD_NAMES, batch_number_from_file(F.col("file_name")).alias("input_number"))
    return valid, quarantine


@utc_job
def order_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order files in the quoted dialect as typed 14-column headers; bad lines quarantined."""
    valid, _ = parse_order_text(spark, data_dir)
    return valid


@utc_job
def order_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw order-header lines that do not fit the dialect or its types."""
    _, quarantine = parse_order_text(spark, data_dir)
    return spark.read.parquet(quarantine)


def _header_sql() -> str:
    numbers = {"order_id": ("BIGINT", INTEGER_PATTERN, False), "employee_id": ("INTEGER", INTEGER_PATTERN, True),
               "ship_via": ("INTEGER", INTEGER_PATTERN, False), "freight": ("FLOAT", DECIMAL_PATTERN, False)}
    dates = {"order_date", "required_date", "shipped_date"}
    typed, checks = [], []
    line_pattern = HEADER_LINE_PATTERN.replace("*+", "*").replace("'", "''")
    for i, name in enumerate(HEADER_FIELD_NAMES, start=1):
        raw = f"coalesce(tokens[{i}], '')"
        quoted = f"starts_with({raw}, '''')"
        bare = f"trim({raw})"
        if name in numbers:
            t, pat, nullable = numbers[name]
            expr = f"CASE WHEN NOT {quoted} AND regexp_full_match({bare}, '{pat}') THEN TRY_CAST({bare} AS {t}) END"
            ok = f"({expr}) IS NOT NULL" + (f" OR (NOT {quoted} AND {bare} = '')" if nullable else "")
        else:
            inner = f"CASE WHEN {quoted} THEN {raw}[2:-2] ELSE {bare} END"
            text = f"nullif({inner}, '')"
            if name in dates:
                expr = f"CASE WHEN regexp_full_match({text}, '{DATE_PATTERN}') THEN TRY_CAST({text} AS DATE) END"
                ok = f"{text} IS NULL OR ({expr}) IS NOT NULL"
            else:
                expr, ok = text, "true"
        typed.append(f"{expr} AS {name}")
        checks.append(f"({ok})")
    valid = f"regexp_full_match(value, '{line_pattern}') AND " + " AND ".join(checks)
    token = "(''[^'']*''|[^,'']*)(, *|$)"
    return (f"WITH s AS (SELECT *, regexp_extract_all(value, '{token}', 1) AS tokens FROM order_text),\n"
            f"t AS (SELECT line_id, file_name, value, {', '.join(typed)}, coalesce({valid}, false) AS valid "
            f"FROM s)\n")


_PARSED_HEADERS_SQL = _header_sql()
ORDER_TEXT_PARSE_SQL = _PARSED_HEADERS_SQL + (
    "SELECT line_id, " + ", ".join(HEADER_FIELD_NAMES)
    + ", TRY_CAST(regexp_extract(file_name, '([0-9]+)(\\.[A-Za-z0-9]*)?$', 1) AS INTEGER) AS input_number "
    + "FROM t WHERE valid")
ORDER_TEXT_REJECTS_SQL = _PARSED_HEADERS_SQL + "SELECT line_id, file_name, value FROM t WHERE NOT valid"


@utc_job
def raw_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per order from both raw text feeds, with or without a header or lines.

    Text that can't be parsed goes to a quarantine table for each feed, with
    its line id. An order's header is the last one of its newest file.
    """
    parsed = parse_lines(tables.line_text(spark, data_dir), keep=("line_id", "value"))
    parsed.where(~F.col("valid")).select("line_id", "value").write.parquet(
        f"{run_folder(spark, 'raw_order_assembly')}/rejected_lines")
    lines = parsed.where("valid").groupBy("order_id").agg(F.count("*").alias("line_count"), F.sum("quantity").alias("sum_quantity"))
    headers, _ = parse_order_text(spark, data_dir)
    current = latest_by_key(headers.select("order_id", "input_number", "line_id", "customer_id", "ship_country"), order=("input_number", "line_id"))
    return lines.join(current.withColumn("has_header", F.lit(True)), "order_id", "full").select(
        "order_id", F.coalesce("has_header", F.lit(False)).alias("has_header"), "customer_id", "ship_country",
        F.coalesce("line_count", F.lit(0)).alias("line_count"), "sum_quantity")


RAW_ORDER_ASSEMBLY_SQL = f"""
SELECT coalesce(l.order_id, h.order_id) AS order_id, h.order_id IS NOT NULL AS has_header, h.customer_id, h.ship_country,
       coalesce(l.n, 0) AS line_count, l.total AS sum_quantity
FROM (SELECT order_id, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS total FROM ({_PARSED_LINES_SQL} SELECT * FROM v WHERE valid) GROUP BY order_id) l
FULL JOIN (SELECT * FROM ({ORDER_TEXT_PARSE_SQL})
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY input_number DESC NULLS LAST, line_id DESC) = 1) h
ON l.order_id = h.order_id
"""
