"""Property: refreshing views from effective deltas equals recomputing them, for random change rounds."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.operators import changes as ch
from orderpulse.operators import views

LINE = "order_id long, product_id int, unit_price float, quantity int, discount float"
CHANGE = ("change_id long, round_no int, op string, order_id long, product_id int, unit_price float, "
          "quantity int, discount float")

# Made-up lines from a small pool, so inserts and deletes often hit the same line;
# null values and a quantity above the view threshold are included.
# Prices and discounts are exact in 32 bits.
POOL = [(1, 1, 1.0, 10, 0.0), (1, 2, 2.0, 40, 0.25), (2, None, 1.0, None, 0.0), (3, 2, 3.5, 50, None)]
line_ix = st.integers(min_value=0, max_value=len(POOL) - 1)
change = st.tuples(st.integers(min_value=1, max_value=3), st.sampled_from(["insert", "delete"]), line_ix)


def simulate(base, changes):
    bag = Counter(POOL[i] for i in base)
    after = {}
    for r in sorted({c[0] for c in changes} | {1, 2, 3}):
        for _, op, i in (c for c in changes if c[0] == r and c[1] == "insert"):
            bag[POOL[i]] += 1
        for _, op, i in (c for c in changes if c[0] == r and c[1] == "delete"):
            if bag[POOL[i]] > 0:
                bag[POOL[i]] -= 1
        after[r] = +bag
    return after


def product_view(bag):
    out = {}
    for line, n in bag.items():
        count, total, present = out.get(line[1], (0, 0, 0))
        q = line[3]
        out[line[1]] = (count + n, total + (q or 0) * n, present + (n if q is not None else 0))
    return {p: (c, t if k else None) for p, (c, t, k) in out.items()}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(line_ix, max_size=8), changes=st.lists(change, max_size=10))
def test_refreshed_views_equal_recomputation(spark, base, changes):
    base_df = spark.createDataFrame([POOL[i] for i in base], LINE)
    rows = [(n, r, op, *POOL[i]) for n, (r, op, i) in enumerate(changes)]
    change_df = spark.createDataFrame(rows, CHANGE)
    counts = ch.line_counts(base_df)
    want = simulate(base, changes)

    aggregate = views.aggregate_state(counts)
    large = F.col("quantity") > 35
    selection = views.selection_state(counts, large)
    stored = counts.collect()
    for r in sorted(want):
        deltas = ch.round_deltas(spark.createDataFrame(stored, LINE + ", copies bigint"), change_df.where(F.col("round_no") == r)).collect()
        stored += deltas
        delta_df = spark.createDataFrame(deltas, LINE + ", copies bigint")
        aggregate = views.refresh_aggregate(aggregate, delta_df)
        selection = views.refresh_selection(selection, delta_df, large)
        got_view = {x.product_id: (x.line_count, x.sum_quantity) for x in views.aggregate_output(aggregate).collect()}
        assert got_view == product_view(want[r])
        got_sel = {tuple(x[k] for k in ch.LINE_VALUES): x.copies for x in selection.collect()}
        assert got_sel == {line: n for line, n in want[r].items() if line[3] is not None and line[3] > 35}

    final = {tuple(x[k] for k in ch.LINE_VALUES): x.copies for x in ch.apply_rounds(counts, change_df).collect()}
    assert final == dict(want[max(want)])
