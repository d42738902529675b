"""Formatting typed values as text lines: CSV batches, header dialect, totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text used in staged CSV files: UTC, microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Timestamp text of window labels, to the second.
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def plain_number(c: Column, data_type: T.DataType) -> Column:
    """A number as plain decimal text (no exponent) that reads back to the same value."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        short = c.cast("string")
        # Shortest round-trip form. Where it has an exponent (-d.ddE-dd), the
        # decimal point is moved in the text, so no digit is lost.
        part = lambda i: F.regexp_extract(short, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
        digits = F.concat(part(2), F.regexp_replace(part(3), "0+$", ""))
        power = part(4).try_cast("int")
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
        whole = F.rpad(digits, power + 1, "0")
        rest = F.substring(digits, power + F.lit(2), F.length(digits))
        wide = F.when(power < 0, small).when(rest == "", whole).otherwise(F.concat(whole, F.lit("."), rest))
        return F.when(F.instr(short, "E") > 0, F.concat(part(1), wide)).otherwise(short)
    return c.cast("string")


def csv_field(c: Column, data_type: T.DataType) -> Column:
    """One CSV field: plain decimal numbers, UTC microsecond stamps, empty for null."""
    if isinstance(data_type, T.TimestampType):
        text = F.date_format(c, CSV_TIMESTAMP_FORMAT)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, T.NumericType):
        text = plain_number(c, data_type)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_line(schema: T.StructType) -> Column:
    """Headerless CSV line of all fields of ``schema``, in order."""
    return F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in schema.fields])


def header_field(c: Column, data_type: T.DataType) -> Column:
    """One field of the quoted header dialect: quoted strings and dates (a quote inside is doubled), bare numbers."""
    if isinstance(data_type, T.NumericType):
        return F.coalesce(plain_number(c, data_type), F.lit(""))
    if isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.concat(F.lit("'"), F.coalesce(F.replace(text, F.lit("'"), F.lit("''")), F.lit("")), F.lit("'"))


def header_line(schema: T.StructType) -> Column:
    """One order header in the comma-and-space, single-quoted dialect.

    A header is one line, so the dialect cannot hold a line break: a value with
    one fails the job, rather than being written as several broken lines.
    """
    line = F.concat_ws(", ", *[header_field(F.col(f.name), f.dataType) for f in schema.fields])
    broken = F.raise_error(F.concat(F.lit("order header holds a line break: "), line))
    return F.when(line.rlike(r"[\r\n]"), broken).otherwise(line)


# Longest ``<key>,<total>`` line of two 64-bit numbers, with its line feed.
TOTAL_LINE_MAX_BYTES = 41
# Text files of total lines are capped at 10 KiB unless a file holds a single line.
TEXT_FILE_MAX_BYTES = 10 * 1024


def lines_per_file(max_file_bytes: int = TEXT_FILE_MAX_BYTES, max_line_bytes: int = TOTAL_LINE_MAX_BYTES) -> int:
    """Rows per text file that keep every file within ``max_file_bytes``."""
    return max(1, max_file_bytes // max_line_bytes)


def total_line(key: Column, total: Column) -> Column:
    """``<key>,<total>`` with a null total left empty, as in ``123,``."""
    return F.concat(key.cast("string"), F.lit(","), F.coalesce(total.cast("string"), F.lit("")))
