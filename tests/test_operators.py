"""Operators on small made-up data with odd rows, against brute-force Python."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from orderpulse.operators.headers import latest_by_key
from orderpulse.operators.joins import country_window_totals, line_order_join
from orderpulse.operators.ranking import smallest_distinct, top_k, with_positions
from orderpulse.operators.reduce import first_line_reduce

T0 = dt.datetime(2024, 3, 4, 8, 0, 0)


def test_positions_are_dense_across_many_partitions(spark):
    rng = random.Random(7)
    # Made-up values with many ties, spread over many partitions.
    values = [(i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(values, "id long, v int").repartition(13)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_positions(df, order).collect()}
    want = {row[0]: pos for pos, row in enumerate(sorted(values, key=lambda r: (-r[1], r[0])), start=1)}
    assert got == want


def test_smallest_distinct_ignores_repeats_and_nulls(spark):
    # Made-up ids: a heavily repeated small id, nulls, and ids spread over partitions.
    ids = [5] * 500 + [None] * 20 + list(range(100, 0, -3)) + [2, 2, 3]
    df = spark.createDataFrame([(i,) for i in ids], "order_id long").repartition(7)
    got = [r.order_id for r in smallest_distinct(df, "order_id", 10).collect()]
    assert got == sorted({i for i in ids if i is not None})[:10]


def test_top_k_breaks_ties_in_order(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 7)], "k int, v long")
    got = [(r.position, r.k) for r in top_k(df, [F.col("v").desc_nulls_last(), F.col("k")], 3).collect()]
    assert got == [(1, 1), (2, 2), (3, 4)]


def test_first_line_prefers_least_time_then_non_null_fields(spark):
    rows = [  # made-up lines of one order, tied on time
        (1, None, 2.0, 5, 0.1, T0),
        (1, 7, None, 6, 0.1, T0),
        (1, 7, 1.5, None, 0.2, T0),
        (1, 3, 9.9, 1, 0.0, T0 + dt.timedelta(seconds=1)),
    ]
    df = spark.createDataFrame(rows, "order_id long, product_id int, unit_price float, quantity int, "
                                     "discount float, entry_ts timestamp")
    r = first_line_reduce(df, ["order_id"]).collect()[0]
    assert (r.quantity, r.product_id, r.unit_price, r.entry_ts) == (12, 7, 1.5, T0)
    assert abs(r.discount - 0.2) < 1e-6


def test_latest_header_is_independent_of_delivery_order(spark):
    rows = [  # made-up header deliveries of one order, two tied on time and batch
        (9, "X", 1, T0), (9, "Y", 1, T0), (9, "Z", 0, T0 - dt.timedelta(seconds=5)),
    ]
    schema = "order_id long, ship_country string, input_number int, entry_ts timestamp"
    a = latest_by_key(spark.createDataFrame(rows, schema)).collect()
    b = latest_by_key(spark.createDataFrame(list(reversed(rows)), schema)).collect()
    assert a == b and a[0].ship_country == "Y"


def test_country_windows_equal_naive_pair_expansion(spark):
    rng = random.Random(3)
    lines = [(rng.randint(1, 6), rng.choice([None, 1, 2, 40]), T0 + dt.timedelta(seconds=rng.randint(0, 90)))
             for _ in range(300)]  # made-up lines, with null quantities
    headers = [(o, c) for o in range(1, 6) for c in (["A", "A"] if o == 1 else [None] if o == 2 else ["B"])]
    ldf = spark.createDataFrame(lines, "order_id long, quantity int, entry_ts timestamp")
    hdf = spark.createDataFrame(headers, "order_id long, ship_country string")
    got = {(r.ship_country, r.window_start): r.sum_quantity for r in country_window_totals(ldf, hdf).collect()}
    sums, seen = Counter(), set()
    for order_id, q, ts in lines:
        for h_order, country in headers:
            if h_order != order_id:
                continue
            s = int(ts.timestamp()) // 15 * 15
            for start in (s, s - 15):
                key = (country, dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None))
                seen.add(key)
                sums[key] += q or 0
    want = {k: (sums[k] if any(q is not None for o, q, ts in lines for h, c in headers
                                if h == o and (c, k[1]) == k and 0 <= (ts - k[1]).total_seconds() < 30) else None)
            for k in seen}
    assert got == want
    pairs = line_order_join(ldf.withColumn("employee_id", F.lit(1)),
                            hdf.withColumn("employee_id", F.lit(1))).count()
    assert pairs == sum(1 for o, _, _ in lines for h, _ in headers if h == o)


def test_empty_and_all_null_inputs(spark):
    from orderpulse.operators import changes as ch
    from orderpulse.operators import views
    from orderpulse.operators.aggregates import max_value
    empty_ids = spark.createDataFrame([], "order_id long")
    assert smallest_distinct(empty_ids, "order_id", 5).count() == 0
    nulls = spark.createDataFrame([(None,), (None,)], "order_id long")
    assert smallest_distinct(nulls, "order_id", 5).count() == 0
    assert max_value(empty_ids, "order_id", "m").collect()[0].m is None
    assert with_positions(spark.createDataFrame([], "v int"), [F.col("v")]).count() == 0
    # Made-up lines of one product whose quantities are all null.
    lines = spark.createDataFrame([(1, 4, 1.0, None, 0.0), (1, 4, 1.0, None, 0.0)],
                                  "order_id long, product_id int, unit_price float, quantity int, discount float")
    view = views.aggregate_output(views.aggregate_state(ch.line_counts(lines))).collect()
    assert [(r.product_id, r.line_count, r.sum_quantity) for r in view] == [(4, 2, None)]
