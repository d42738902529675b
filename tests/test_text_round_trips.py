"""Values written as text read back unchanged, and bad text is rejected; all rows are made up for these tests."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.format import plain_number
from orderpulse.schemas import ORDER_HEADER_FIELDS
from orderpulse.sources.files import read_text_lines, write_header_text_by_batch


def test_floats_keep_their_value_as_plain_text(spark):
    values = [1e30, 1.2345679e-10, 3e-14, 3.4028235e38, 1.4e-45, -1.5e-7, 12345678.0, 1.25e7, 0.05, 14.0, -0.0, 1e10]
    df = spark.createDataFrame([(v,) for v in values], "v float")
    rows = df.select("v", plain_number(F.col("v"), T.FloatType()).alias("t")).select("v", "t", F.col("t").cast("float").alias("back")).collect()
    for r in rows:
        assert r["back"] == r["v"] and "E" not in r["t"], r


@pytest.mark.parametrize("address", ["1 Main St\nFloor 2", "1 Main St\rFloor 2"])
def test_headers_with_line_breaks_are_refused(spark, scratch, address):
    row = {f.name: None for f in ORDER_HEADER_FIELDS.fields} | {"order_id": 5, "ship_address": address}
    df = spark.createDataFrame([tuple(row.values())], ORDER_HEADER_FIELDS).withColumn("input_number", F.lit(0))
    with pytest.raises(Exception, match="holds a line break"):
        write_header_text_by_batch(df, f"{scratch}/headers")


def test_one_carriage_return_is_dropped(spark, scratch):
    with open(f"{scratch}/a.txt", "wb") as file:
        file.write(b"one\r\ntwo\r\r\nthree")
    assert [r[0] for r in read_text_lines(spark, f"{scratch}/a.txt").collect()] == ["one", "two\r", "three"]
