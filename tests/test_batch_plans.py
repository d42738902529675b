"""Batch jobs against plain SQL over the same tables, on small and odd data."""

import pytest

from orderpulse.plans import batch
from tests.conftest import assert_same_bag, duck

CASES = [
    ("large_lines", batch.large_lines, batch.LARGE_LINES_SQL),
    ("lowest_orders", batch.lowest_orders, batch.LOWEST_ORDERS_SQL),
    ("lowest_order_lines", batch.lowest_order_lines, batch.LOWEST_ORDER_LINES_SQL),
    ("delete_lowest_order_lines", batch.delete_lowest_order_lines, batch.DELETE_LOWEST_ORDER_LINES_SQL),
    ("order_quantity_totals", batch.order_quantity_totals, batch.ORDER_QUANTITY_TOTALS_SQL),
    ("product_quantity_counts", batch.product_quantity_counts, batch.PRODUCT_QUANTITY_COUNTS_SQL),
    ("max_order_id", batch.max_order_id, batch.MAX_ORDER_ID_SQL),
    ("product_batch_totals", batch.product_batch_totals, batch.PRODUCT_BATCH_TOTALS_SQL),
    ("product_count_view", batch.product_count_view, batch.PRODUCT_COUNT_VIEW_SQL),
    ("orphan_lines", batch.orphan_lines, batch.ORPHAN_LINES_SQL),
    ("country_quantity_totals", batch.country_quantity_totals, batch.COUNTRY_QUANTITY_TOTALS_SQL),
    ("line_order_join", batch.line_order_join, batch.LINE_ORDER_JOIN_SQL),
    ("product_sliding_totals", batch.product_sliding_totals, batch.PRODUCT_SLIDING_TOTALS_SQL),
    ("order_sliding_totals", batch.order_sliding_totals, batch.ORDER_SLIDING_TOTALS_SQL),
    ("order_tumbling_totals", batch.order_tumbling_totals, batch.ORDER_TUMBLING_TOTALS_SQL),
    ("line_window_expansion", batch.line_window_expansion, batch.LINE_WINDOW_EXPANSION_SQL),
    ("country_sliding_totals", batch.country_sliding_totals, batch.COUNTRY_SLIDING_TOTALS_SQL),
    ("country_windows_by_total", batch.country_windows_by_total, batch.COUNTRY_WINDOWS_BY_TOTAL_SQL),
    ("order_first_line_reduce", batch.order_first_line_reduce, batch.ORDER_FIRST_LINE_REDUCE_SQL),
    ("order_sliding_reduce", batch.order_sliding_reduce, batch.ORDER_SLIDING_REDUCE_SQL),
    ("late_lines", batch.late_lines, batch.LATE_LINES_SQL),
    ("country_window_corrections", batch.country_window_corrections, batch.COUNTRY_WINDOW_CORRECTIONS_SQL),
    ("redelivered_lines", batch.redelivered_lines, batch.REDELIVERED_LINES_SQL),
    ("header_revisions", batch.header_revisions, batch.HEADER_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_data(spark, odd_dir, name, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_late_lines_are_what_the_stream_drops(spark, small_dir):
    """Stream result plus the late lines' windows equals every closed window's full total."""
    from pyspark.sql import functions as F
    from orderpulse.plans import streams
    kept = streams.late_line_drop(spark, small_dir)
    late = batch.late_lines(spark, small_dir)
    closed_at = kept.agg(F.max("window_end")).first()[0]
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    full = lines.groupBy(F.window("entry_ts", "10 seconds").alias("w"), "product_id") \
        .agg(F.sum("quantity").alias("q")).where(F.col("w.end") <= closed_at)
    kept_total = kept.agg(F.sum("sum_quantity")).first()[0] or 0
    late_total = late.where(F.col("window_end") <= closed_at).agg(F.sum("quantity")).first()[0] or 0
    assert kept_total + late_total == full.agg(F.sum("q")).first()[0]


def test_customer_order_value_matches_sql(spark, odd_dir):
    """Sums of floating-point values depend on their order, so they are compared within rounding."""
    got = {r["customer_id"]: tuple(r)[1:] for r in batch.customer_order_value(spark, odd_dir).collect()}
    want = {r[0]: r[1:] for r in duck(odd_dir).execute(batch.CUSTOMER_ORDER_VALUE_SQL).fetchall()}
    assert got.keys() == want.keys() and len(got) > 10
    for customer, row in want.items():
        assert got[customer][:3] == row[:3], customer
        assert got[customer][3] == (row[3] if row[3] is None else pytest.approx(row[3], rel=1e-9))
