"""Fixed schemas of the order entities. Schemas are given, never inferred."""

from pyspark.sql import types as T

# One order line as delivered by the feed.
ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("unit_price", T.FloatType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.FloatType()),
    T.StructField("input_number", T.IntegerType()),
    T.StructField("entry_ts", T.TimestampType()),
])
LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]

# The five values that identify an order line in change rounds and views.
LINE_VALUES = ["order_id", "product_id", "unit_price", "quantity", "discount"]

# The fourteen header fields, in file order, then the delivery columns.
ORDER_HEADER_FIELDS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("employee_id", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("required_date", T.DateType()),
    T.StructField("shipped_date", T.DateType()),
    T.StructField("ship_via", T.IntegerType()),
    T.StructField("freight", T.FloatType()),
    T.StructField("ship_name", T.StringType()),
    T.StructField("ship_address", T.StringType()),
    T.StructField("ship_city", T.StringType()),
    T.StructField("ship_region", T.StringType()),
    T.StructField("ship_postal_code", T.StringType()),
    T.StructField("ship_country", T.StringType()),
])
HEADER_FIELD_NAMES = [f.name for f in ORDER_HEADER_FIELDS.fields]

ORDER_RECORDS = T.StructType(ORDER_HEADER_FIELDS.fields + [
    T.StructField("input_number", T.IntegerType()),
    T.StructField("entry_ts", T.TimestampType()),
])
RECORD_COLUMNS = [f.name for f in ORDER_RECORDS.fields]

LINE_TEXT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("input_number", T.IntegerType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ORDER_TEXT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

LINE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("unit_price", T.FloatType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.FloatType()),
    T.StructField("changed_ts", T.TimestampType()),
])


def ddl(schema: T.StructType) -> str:
    """Column list in SQL DDL form, for CREATE TABLE statements."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
