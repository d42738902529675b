"""Batch jobs over order lines and order headers.

Every ``*_SQL`` constant states the same result in plain SQL over the stored
tables (registered as views named after them); the test suite runs it in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions.windows import expand_windows, time_window, window_bounds
from orderpulse.operators import aggregates as agg
from orderpulse.operators.headers import latest_by_key
from orderpulse.operators.joins import (country_totals_current, country_window_losses, country_window_totals,
                                        line_order_join as join_lines, orphan_orders)
from orderpulse.operators.ranking import smallest_distinct, with_positions
from orderpulse.operators.reduce import first_line_reduce
from orderpulse.schemas import LINE_COLUMNS
from orderpulse.session import run_folder, utc_job
from orderpulse.sources import tables

LOWEST_ORDER_COUNT = 100
LARGE_QUANTITY = 35


BULK_ORDERS_VIEW_NAME = "bulk_orders"


@utc_job
def large_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with quantity over 35, registered as the bulk-orders selection view and read through it."""
    agg.large_lines(tables.order_lines(spark, data_dir), LARGE_QUANTITY).createOrReplaceTempView(BULK_ORDERS_VIEW_NAME)
    return spark.table(BULK_ORDERS_VIEW_NAME)


LARGE_LINES_SQL = "SELECT * FROM order_lines WHERE quantity > 35"


@utc_job
def lowest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 lowest distinct order ids among the order headers."""
    return smallest_distinct(tables.order_records(spark, data_dir), "order_id", LOWEST_ORDER_COUNT)


LOWEST_ORDERS_SQL = "SELECT DISTINCT order_id FROM order_records ORDER BY order_id LIMIT 100"


def lowest_order_ids(spark: SparkSession, data_dir: str, n: int = LOWEST_ORDER_COUNT) -> list[int]:
    """The ``n`` lowest distinct order ids as a list: at most ``n`` values by construction."""
    return [r[0] for r in smallest_distinct(tables.order_records(spark, data_dir), "order_id", n).collect()]


def lines_of_orders(lines: DataFrame, ids: list[int], keep: bool = True) -> DataFrame:
    """Lines whose order is (``keep``) or is not in ``ids``, a short list of ids.

    An ``IN`` filter on a short literal list reaches the Parquet scan, which
    skips row groups outside the ids' range; no join or shuffle is needed.
    Lines without an order id are never in the list.
    """
    member = F.col("order_id").isin(ids) if ids else F.lit(False)
    return lines.where(member) if keep else lines.where(~member | F.col("order_id").isNull())


@utc_job
def lowest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the 100 lowest orders, selected by the list of those ids."""
    return lines_of_orders(tables.order_lines(spark, data_dir), lowest_order_ids(spark, data_dir))


LOWEST_ORDER_LINES_SQL = """
SELECT * FROM order_lines
WHERE order_id IN (SELECT DISTINCT order_id FROM order_records ORDER BY order_id LIMIT 100)
"""


@utc_job
def delete_lowest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the lines of the 100 lowest orders, written as a new snapshot of the lines table."""
    kept = lines_of_orders(tables.order_lines(spark, data_dir), lowest_order_ids(spark, data_dir), keep=False)
    snapshot = f"{run_folder(spark, 'order_lines_snapshot')}/order_lines"
    kept.write.parquet(snapshot)
    return spark.read.parquet(snapshot).select(*LINE_COLUMNS)


DELETE_LOWEST_ORDER_LINES_SQL = """
SELECT * FROM order_lines
WHERE order_id NOT IN (SELECT DISTINCT order_id FROM order_records ORDER BY order_id LIMIT 100)
"""


@utc_job
def order_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per order."""
    return agg.totals_by(tables.order_lines(spark, data_dir), ["order_id"], "quantity")


ORDER_QUANTITY_TOTALS_SQL = """
SELECT order_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM order_lines GROUP BY order_id
"""


@utc_job
def product_quantity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product that carry a quantity."""
    return agg.count_present_by(tables.order_lines(spark, data_dir), "product_id", "quantity")


PRODUCT_QUANTITY_COUNTS_SQL = "SELECT product_id, count(quantity) AS cnt FROM order_lines GROUP BY product_id"


@utc_job
def max_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest order id of the order headers."""
    return agg.max_value(tables.order_records(spark, data_dir), "order_id", "max_order_id")


MAX_ORDER_ID_SQL = "SELECT max(order_id) AS max_order_id FROM order_records"


@utc_job
def product_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per product and delivery batch (the batch stands for its arrival stamp)."""
    return agg.totals_by(tables.order_lines(spark, data_dir), ["product_id", "input_number"])


PRODUCT_BATCH_TOTALS_SQL = """
SELECT product_id, input_number, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines GROUP BY product_id, input_number
"""

PRODUCT_COUNT_VIEW_NAME = "ordered_item_count"


@utc_job
def product_count_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered-item-count view, registered under its name and read back through it."""
    view = agg.count_and_total_by(tables.order_lines(spark, data_dir), ["product_id"])
    view.createOrReplaceTempView(PRODUCT_COUNT_VIEW_NAME)
    return spark.table(PRODUCT_COUNT_VIEW_NAME)


PRODUCT_COUNT_VIEW_SQL = """
SELECT product_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines GROUP BY product_id
"""


@utc_job
def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that have lines but no header, with their line count and quantity."""
    return orphan_orders(tables.order_lines(spark, data_dir), tables.order_records(spark, data_dir))


ORPHAN_LINES_SQL = """
SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM order_records)
GROUP BY order_id
"""


@utc_job
def country_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and quantity per ship country, each line against its order's current header."""
    return country_totals_current(tables.order_lines(spark, data_dir), tables.order_records(spark, data_dir))


COUNTRY_QUANTITY_TOTALS_SQL = """
WITH current AS (
  SELECT order_id, ship_country FROM (
    SELECT order_id, ship_country,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY entry_ts DESC, input_number DESC, ship_country DESC NULLS LAST) AS rn
    FROM order_records) WHERE rn = 1)
SELECT c.ship_country, count(*) AS line_count, CAST(sum(l.quantity) AS BIGINT) AS sum_quantity
FROM order_lines l JOIN current c USING (order_id) GROUP BY c.ship_country
"""


@utc_job
def customer_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and value ordered per customer, each line priced once against its order's current header.

    Customer codes are compared without outer spaces and in upper case. Lines
    are totalled per order before the join, so revised headers add nothing.
    """
    headers = tables.order_records(spark, data_dir).select(
        "order_id", F.upper(F.trim("customer_id")).alias("customer_id"), "entry_ts", "input_number")
    priced = F.col("unit_price").cast("double") * F.col("quantity") * (1 - F.col("discount").cast("double"))
    lines = tables.order_lines(spark, data_dir).withColumn("value", priced).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count("value").alias("priced"), F.sum("value").alias("value"))
    return latest_by_key(headers).join(lines, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("order_count"), F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
        F.coalesce(F.sum(F.col("lines") - F.col("priced")), F.lit(0)).alias("unpriced_lines"), F.sum("value").alias("order_value"))


CUSTOMER_ORDER_VALUE_SQL = """
WITH current AS (
  SELECT order_id, customer FROM (
    SELECT order_id, upper(trim(customer_id)) AS customer,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY entry_ts DESC, input_number DESC, upper(trim(customer_id)) DESC NULLS LAST) AS rn
    FROM order_records) WHERE rn = 1)
SELECT c.customer AS customer_id, count(DISTINCT c.order_id) AS order_count, count(l.order_id) AS line_count,
       count(l.order_id) - count(l.unit_price::DOUBLE * l.quantity * l.discount) AS unpriced_lines,
       sum(l.unit_price::DOUBLE * l.quantity * (1 - l.discount::DOUBLE)) AS order_value
FROM current c LEFT JOIN order_lines l USING (order_id) GROUP BY c.customer
"""


@utc_job
def line_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line paired with every header row of its order."""
    return join_lines(tables.order_lines(spark, data_dir), tables.order_records(spark, data_dir))


LINE_ORDER_JOIN_SQL = """
SELECT l.order_id, h.ship_country, h.employee_id, l.quantity, l.entry_ts
FROM order_lines l JOIN order_records h ON l.order_id = h.order_id
"""


def _window_sql(size_s: int, slide_s: int) -> tuple[str, str, str]:
    """SQL pieces of epoch-aligned windows: FROM-suffix, start and end expressions."""
    n = size_s // slide_s
    start = f"make_timestamp((epoch_us(entry_ts) // {slide_s * 1000000} - k) * {slide_s * 1000000})"
    end = f"make_timestamp((epoch_us(entry_ts) // {slide_s * 1000000} - k) * {slide_s * 1000000} + {size_s * 1000000})"
    return f", range(0, {n}) AS r(k)", start, end


@utc_job
def product_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per product in 20-second windows every 10 seconds."""
    lines = tables.order_lines(spark, data_dir)
    return lines.groupBy(time_window("entry_ts", "20 seconds", "10 seconds").alias("window"), "product_id") \
        .agg(agg.quantity_sum().alias("sum_quantity")) \
        .select(*window_bounds(), "product_id", "sum_quantity")


_W20 = _window_sql(20, 10)
PRODUCT_SLIDING_TOTALS_SQL = f"""
SELECT {_W20[1]} AS window_start, {_W20[2]} AS window_end, product_id,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines{_W20[0]} GROUP BY ALL
"""


@utc_job
def order_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per order in 30-second windows every 10 seconds."""
    lines = tables.order_lines(spark, data_dir)
    return lines.groupBy(time_window("entry_ts", "30 seconds", "10 seconds").alias("window"), "order_id") \
        .agg(agg.quantity_sum().alias("sum_quantity")) \
        .select(*window_bounds(), "order_id", "sum_quantity")


_W30 = _window_sql(30, 10)
ORDER_SLIDING_TOTALS_SQL = f"""
SELECT {_W30[1]} AS window_start, {_W30[2]} AS window_end, order_id,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines{_W30[0]} GROUP BY ALL
"""


@utc_job
def order_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per order in disjoint 20-second windows."""
    lines = tables.order_lines(spark, data_dir)
    return lines.groupBy(time_window("entry_ts", "20 seconds").alias("window"), "order_id") \
        .agg(agg.quantity_sum().alias("sum_quantity")) \
        .select(*window_bounds(), "order_id", "sum_quantity")


_T20 = _window_sql(20, 20)
ORDER_TUMBLING_TOTALS_SQL = f"""
SELECT {_T20[1]} AS window_start, {_T20[2]} AS window_end, order_id,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines{_T20[0]} GROUP BY ALL
"""


@utc_job
def line_window_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line once per 20-second window (every 10 seconds) that contains it."""
    return expand_windows(tables.order_lines(spark, data_dir), "entry_ts", "20 seconds", "10 seconds",
                          ["order_id", "product_id", "quantity", "entry_ts"])


LINE_WINDOW_EXPANSION_SQL = f"""
SELECT order_id, product_id, quantity, entry_ts, {_W20[1]} AS window_start, {_W20[2]} AS window_end
FROM order_lines{_W20[0]}
"""


@utc_job
def country_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per ship country in 30-second windows every 15 seconds over line-header pairs."""
    return country_window_totals(tables.order_lines(spark, data_dir), tables.order_records(spark, data_dir))


_W30_15 = _window_sql(30, 15)
COUNTRY_SLIDING_TOTALS_SQL = f"""
SELECT h.ship_country, {_W30_15[1].replace('entry_ts', 'l.entry_ts')} AS window_start,
       {_W30_15[2].replace('entry_ts', 'l.entry_ts')} AS window_end,
       CAST(sum(l.quantity) AS BIGINT) AS sum_quantity
FROM order_lines l JOIN order_records h ON l.order_id = h.order_id{_W30_15[0]}
GROUP BY ALL
"""


@utc_job
def country_windows_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country window totals numbered from the largest total down."""
    totals = country_sliding_totals(spark, data_dir)
    order = [F.col("sum_quantity").desc_nulls_last(), F.col("window_start").asc(),
             F.col("ship_country").asc_nulls_last()]
    ranked = with_positions(totals, order)
    return ranked.select("position", "ship_country", "window_start", "window_end", "sum_quantity")


COUNTRY_WINDOWS_BY_TOTAL_SQL = f"""
WITH t AS ({COUNTRY_SLIDING_TOTALS_SQL})
SELECT row_number() OVER (ORDER BY sum_quantity DESC NULLS LAST, window_start, ship_country NULLS LAST) AS position,
       ship_country, window_start, window_end, sum_quantity
FROM t
"""


@utc_job
def order_first_line_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order folded into one record: summed quantity plus its first line's fields."""
    return first_line_reduce(tables.order_lines(spark, data_dir), ["order_id"])


_FIRST_LINE_ORDER = "entry_ts, product_id NULLS LAST, unit_price NULLS LAST, discount NULLS LAST"
ORDER_FIRST_LINE_REDUCE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_FIRST_LINE_ORDER}) AS r,
         sum(quantity) OVER (PARTITION BY order_id) AS q
  FROM order_lines)
SELECT order_id, CAST(q AS BIGINT) AS quantity, product_id, unit_price, discount, entry_ts FROM r WHERE r = 1
"""


@utc_job
def order_sliding_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and 30-second window every 10 seconds: summed quantity plus the window's first line."""
    lines = tables.order_lines(spark, data_dir)
    out = first_line_reduce(lines, [time_window("entry_ts", "30 seconds", "10 seconds").alias("window"), "order_id"])
    return out.select(*window_bounds(), "order_id", "quantity", "product_id", "unit_price", "discount", "entry_ts")


ORDER_SLIDING_REDUCE_SQL = f"""
WITH w AS (
  SELECT {_W30[1]} AS window_start, {_W30[2]} AS window_end, order_id, product_id, unit_price, quantity,
         discount, entry_ts
  FROM order_lines{_W30[0]}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, order_id ORDER BY {_FIRST_LINE_ORDER}) AS r,
             sum(quantity) OVER (PARTITION BY window_start, order_id) AS q FROM w)
SELECT window_start, window_end, order_id, CAST(q AS BIGINT) AS quantity, product_id, unit_price, discount, entry_ts
FROM r WHERE r = 1
"""


def lateness_bounds(lines: DataFrame, batches: DataFrame, delay_s: int) -> DataFrame:
    """Per delivery batch, the time up to which a stream with a watermark of ``delay_s`` had closed windows: (input_number, late_at).

    Spark judges a micro-batch against the watermark of the one before, which
    follows the greatest entry time of the lines up to two batches back.
    """
    per_batch = batches.distinct().join(lines.groupBy("input_number").agg(F.max("entry_ts").alias("batch_max")), "input_number", "left")
    ordered = Window.orderBy("input_number")
    seen = per_batch.select("input_number", F.max("batch_max").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("seen"))
    return seen.select("input_number", (F.lag("seen", 2).over(ordered) - F.expr(f"INTERVAL {delay_s} SECONDS")).alias("late_at"))


@utc_job
def country_window_corrections(spark: SparkSession, data_dir: str, delay_s: int = 5) -> DataFrame:
    """Country windows whose published total missed late lines or headers, with the total they should have had."""
    lines, headers = tables.order_lines(spark, data_dir), tables.order_records(spark, data_dir)
    batches = lines.select("input_number").union(headers.select("input_number"))
    return country_window_losses(lines, headers, F.broadcast(lateness_bounds(lines, batches, delay_s)))


COUNTRY_WINDOW_CORRECTIONS_SQL = f"""
WITH seen AS (SELECT input_number, max(batch_max) OVER (ORDER BY input_number ROWS UNBOUNDED PRECEDING) AS seen
              FROM (SELECT input_number, max(entry_ts) AS batch_max
                    FROM (SELECT input_number, entry_ts FROM order_lines UNION ALL SELECT input_number, NULL FROM order_records) GROUP BY ALL)),
bounds AS (SELECT input_number, lag(seen, 2) OVER (ORDER BY input_number) - INTERVAL 5 SECOND AS late_at FROM seen),
pairs AS (SELECT l.quantity, l.entry_ts, h.ship_country, greatest(l.input_number, h.input_number) AS input_number
          FROM order_lines l JOIN order_records h ON l.order_id = h.order_id),
w AS (SELECT ship_country, quantity, input_number, {_W30_15[1]} AS window_start, {_W30_15[2]} AS window_end FROM pairs{_W30_15[0]}),
judged AS (SELECT w.*, coalesce(window_end <= late_at, false) AS late FROM w JOIN bounds USING (input_number))
SELECT ship_country, window_start, window_end, count(*) FILTER (late) AS dropped_pairs,
       CAST(sum(quantity) FILTER (NOT late) AS BIGINT) AS published_quantity, CAST(sum(quantity) AS BIGINT) AS full_quantity
FROM judged GROUP BY ALL HAVING count(*) FILTER (late) > 0
"""


@utc_job
def late_lines(spark: SparkSession, data_dir: str, size_s: int = 10, delay_s: int = 5) -> DataFrame:
    """The lines a product-window stream with a watermark would drop as late.

    Batches are replayed in ascending order, one micro-batch each; a line of
    the batch at position p is late when its ``size_s`` window ends at or
    before the greatest entry time of the batches up to position p - 2, less
    ``delay_s`` (Spark judges lateness against the previous batch's
    watermark). The per-batch bounds are one row per delivery batch, so they
    are broadcast to the lines.
    """
    lines = tables.order_lines(spark, data_dir)
    bounds = lateness_bounds(lines, lines.select("input_number"), delay_s)
    window = time_window("entry_ts", f"{size_s} seconds")
    return lines.join(F.broadcast(bounds), "input_number") \
        .select(*LINE_COLUMNS, window.start.alias("window_start"), window.end.alias("window_end"), "late_at") \
        .where(F.col("window_end") <= F.col("late_at"))


LATE_LINES_SQL = """
WITH bm AS (SELECT input_number, max(entry_ts) AS batch_max FROM order_lines GROUP BY input_number),
seen AS (SELECT input_number, max(batch_max) OVER (ORDER BY input_number ROWS UNBOUNDED PRECEDING) AS seen FROM bm),
bounds AS (SELECT input_number, lag(seen, 2) OVER (ORDER BY input_number) - INTERVAL 5 SECOND AS late_at FROM seen),
w AS (SELECT l.*, make_timestamp(epoch_us(l.entry_ts) // 10000000 * 10000000) AS window_start,
             make_timestamp(epoch_us(l.entry_ts) // 10000000 * 10000000 + 10000000) AS window_end, b.late_at
      FROM order_lines l JOIN bounds b USING (input_number))
SELECT order_id, product_id, unit_price, quantity, discount, input_number, entry_ts, window_start, window_end,
       late_at
FROM w WHERE window_end <= late_at
"""


@utc_job
def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once as exact copies, with how often each arrived.

    The feed is a bag, so copies are counted rather than dropped; this report
    shows where they come from. The count combines map-side, so one line
    repeated a great many times costs no more than any other.
    """
    lines = tables.order_lines(spark, data_dir)
    return lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


REDELIVERED_LINES_SQL = """
SELECT order_id, product_id, unit_price, quantity, discount, input_number, entry_ts, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""


@utc_job
def header_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header arrived more than once: deliveries, distinct versions and what changed.

    ``versions`` counts distinct header contents (the fourteen fields);
    ``freight_changed`` and ``shipped_changed`` compare the earliest and the
    current delivery (greatest entry time, then batch), null-safe.
    """
    from orderpulse.schemas import HEADER_FIELD_NAMES

    headers = tables.order_records(spark, data_dir)
    content = F.struct(*[F.col(c) for c in HEADER_FIELD_NAMES if c != "order_id"])
    ordering = F.struct(F.col("entry_ts"), F.col("input_number"), content.alias("h"))
    per_order = headers.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct(content).alias("versions"),
        F.min(ordering).alias("first"), F.max(ordering).alias("last"))
    return per_order.where(F.col("deliveries") > 1).select(
        "order_id", "deliveries", "versions",
        F.col("first.entry_ts").alias("first_entry_ts"), F.col("last.entry_ts").alias("last_entry_ts"),
        (~F.col("first.h.freight").eqNullSafe(F.col("last.h.freight"))).alias("freight_changed"),
        (~F.col("first.h.shipped_date").eqNullSafe(F.col("last.h.shipped_date"))).alias("shipped_changed"))


_HEADER_CONTENT = ["customer_id", "employee_id", "order_date", "required_date", "shipped_date", "ship_via", "freight",
                   "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country"]
HEADER_REVISIONS_SQL = f"""
WITH o AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id ORDER BY entry_ts, input_number,
                       {', '.join(c + ' NULLS FIRST' for c in _HEADER_CONTENT)}) AS first_rank,
    row_number() OVER (PARTITION BY order_id ORDER BY entry_ts DESC, input_number DESC,
                       {', '.join(c + ' DESC NULLS LAST' for c in _HEADER_CONTENT)}) AS last_rank
  FROM order_records),
g AS (SELECT order_id, count(*) AS deliveries,
             count(DISTINCT struct_pack({', '.join(c + ' := ' + c for c in _HEADER_CONTENT)})) AS versions
      FROM order_records GROUP BY order_id HAVING count(*) > 1)
SELECT g.order_id, g.deliveries, g.versions, f.entry_ts AS first_entry_ts, l.entry_ts AS last_entry_ts,
       f.freight IS DISTINCT FROM l.freight AS freight_changed,
       f.shipped_date IS DISTINCT FROM l.shipped_date AS shipped_changed
FROM g JOIN o f ON f.order_id = g.order_id AND f.first_rank = 1
       JOIN o l ON l.order_id = g.order_id AND l.last_rank = 1
"""
