"""File formats written and read back: CSV batches and the header dialect, with awkward values."""

import datetime as dt

from orderpulse.functions.format import csv_line
from orderpulse.schemas import  ORDER_LINES
from orderpulse.sources import files
from tests.conftest import spark_bag

T = dt.datetime(2024, 3, 4, 8, 0, 0, 123456)


def test_csv_lines_round_trip_values_java_prints_with_exponents(spark, scratch):
    # Made-up lines: tiny and huge floats, negative and null values, a 64-bit order id.
    rows = [(1, 1, 0.0001, 3, 0.00025, 0, T), (9_000_000_000, None, 12345678.0, -4, 1.0, 1, T),
            (3, 2, None, None, None, 2, T), (4, 5, 1.5e9, 2_000_000_000, 0.25, 3, T)]
    lines = spark.createDataFrame(rows, ORDER_LINES)
    text = [r[0] for r in lines.select(csv_line(ORDER_LINES)).collect()]
    assert all("E" not in t for t in text)
    files.write_line_csv_by_batch(lines, f"{scratch}/csv")
    assert spark_bag(files.read_line_csv(spark, f"{scratch}/csv")) == spark_bag(lines)
