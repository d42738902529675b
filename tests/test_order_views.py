"""Views that group orders by a value which later deliveries change."""

import datetime as dt

from orderpulse.sources import fs
from orderpulse.streaming.order_views import OrderView, by_country, by_size, order_changes

LINES = "order_id long, quantity int"
HEADERS = "order_id long, entry_ts timestamp, input_number int, ship_country string"


def header(order, minute, batch, country):
    return order, dt.datetime(2024, 3, 4, 8, minute), batch, country


# Made-up deliveries: order 1 moves to France; order 2 gets its header late; order 900 is in a key range of its own.
BATCHES = [
    ([(1, 10), (1, None), (2, 5), (900, 1)], [header(1, 1, 0, "Spain"), header(900, 1, 0, None)]),
    ([(1, 7)], [header(2, 3, 1, "Spain")]),
    ([], [header(1, 5, 2, "France"), header(1, 2, 2, "Norway")]),
]


def views(spark, root, grouped, retried=()):
    for batch, (lines, headers) in enumerate(BATCHES):
        for _ in range(3 if batch in retried else 1):
            view = OrderView(spark, root, grouped, range_size=100)  # a new run each time
            view.apply(order_changes(spark.createDataFrame(lines, LINES), spark.createDataFrame(headers, HEADERS)), batch)
    found = {}
    for row in view.read().collect():
        found.setdefault(row["input_number"], {})[row[0]] = row
    return found


def test_revised_header_moves_earlier_lines(spark, scratch):
    found = views(spark, scratch, by_country, retried=(1, 2))
    totals = {b: {c: (r["line_count"], r["quantity_sum"]) for c, r in rows.items()} for b, rows in found.items()}
    assert totals == {0: {"Spain": (2, 10), None: (1, 1)}, 1: {"Spain": (4, 22), None: (1, 1)}, 2: {"Spain": (1, 5), "France": (3, 17), None: (1, 1)}}


def test_a_batch_touches_only_the_ranges_of_its_orders(spark, scratch):
    views(spark, scratch, by_country)
    assert fs.list_children(spark, f"{scratch}/orders/batch_id=0", dirs=True) == ["key_range=0", "key_range=9"]
    assert all(fs.list_children(spark, f"{scratch}/orders/batch_id={b}", dirs=True) == ["key_range=0"] for b in (1, 2))


def test_sizes_leave_no_empty_groups(spark, scratch):
    found = views(spark, scratch, by_size, retried=(1,))
    assert {b: {q: r["order_count"] for q, r in rows.items()} for b, rows in found.items()} == {
        0: {10: 1, 5: 1, 1: 1}, 1: {17: 1, 5: 1, 1: 1}, 2: {17: 1, 5: 1, 1: 1}}


def test_products_meet_whatever_batch_they_come_in(spark, scratch):
    from orderpulse.streaming.product_pairs import ProductPairs
    # Made-up lines for the test: order 1 gets its products over three batches, one of them twice.
    batches = [[(1, 10), (1, 20), (2, 10)], [(1, 5), (1, 20), (2, 20), (3, None)], [(1, 30), (1, 30), (1, 5)]]
    for batch, rows in enumerate(batches):
        for _ in range(2):
            counts = ProductPairs(spark, scratch, range_size=2)
            counts.apply(spark.createDataFrame(rows, "order_id long, product_id int"), batch)
    got = {(r["product_a"], r["product_b"]): r["order_count"] for r in counts.read().collect()}
    assert got == {(10, 20): 2, (5, 10): 1, (5, 20): 1, (5, 30): 1, (10, 30): 1, (20, 30): 1}
