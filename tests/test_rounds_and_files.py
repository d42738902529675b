"""Change rounds, maintained views, changelogs, appends and file sinks against plain SQL."""

import os

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import changes as ch
from orderpulse.operators import views
from orderpulse.plans import files, rounds
from orderpulse.sources import fs
from tests.conftest import assert_same_bag, spark_bag

CASES = [
    ("line_change_apply", rounds.line_change_apply, rounds.LINE_CHANGE_APPLY_SQL),
    ("product_count_view_rounds", rounds.product_count_view_rounds, rounds.PRODUCT_COUNT_VIEW_ROUNDS_SQL),
    ("large_line_view_rounds", rounds.large_line_view_rounds, rounds.LARGE_LINE_VIEW_ROUNDS_SQL),
    ("product_price_range_rounds", rounds.product_price_range_rounds, rounds.PRODUCT_PRICE_RANGE_ROUNDS_SQL),
    ("order_totals_changelog", rounds.order_totals_changelog, rounds.ORDER_TOTALS_CHANGELOG_SQL),
    ("order_totals_upserts", rounds.order_totals_upserts, rounds.ORDER_TOTALS_UPSERTS_SQL),
    ("country_total_view_batches", rounds.country_total_view_batches, rounds.COUNTRY_TOTAL_VIEW_BATCHES_SQL),
    ("order_size_distribution", rounds.order_size_distribution, rounds.ORDER_SIZE_DISTRIBUTION_SQL),
    ("order_append_rounds", rounds.order_append_rounds, rounds.ORDER_APPEND_ROUNDS_SQL),
    ("line_csv_table", files.line_csv_table, files.LINE_CSV_TABLE_SQL),
    ("text_file_lines", files.text_file_lines, files.TEXT_FILE_LINES_SQL),
    ("line_partitioned_sink", files.line_partitioned_sink, files.LINE_PARTITIONED_SINK_SQL),
    ("order_batch_export", files.order_batch_export, files.ORDER_BATCH_EXPORT_SQL),
    ("order_header_export", files.order_header_export, files.ORDER_HEADER_EXPORT_SQL),
    ("order_total_text_files", files.order_total_text_files, files.ORDER_TOTAL_LINES_SQL),
    ("order_total_text_snapshot", files.order_total_text_snapshot, files.ORDER_TOTAL_LINES_SQL),
    ("large_line_hop_max", files.large_line_hop_max, files.LARGE_LINE_HOP_MAX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)


def test_header_latest_matches_sql(spark, odd_dir):
    assert_same_bag(rounds.order_header_latest(spark, odd_dir), odd_dir, rounds.ORDER_HEADER_LATEST_SQL)


def test_header_latest_has_one_row_per_order(spark, odd_dir):
    out = rounds.order_header_latest(spark, odd_dir)
    assert out.count() == out.select("order_id").distinct().count()


LINE_SCHEMA = ("order_id long, product_id int, unit_price float, quantity int, discount float")
CHANGE_SCHEMA = ("change_id long, round_no int, op string, order_id long, product_id int, unit_price float, "
                 "quantity int, discount float")


def test_rounds_clamp_and_null_keys(spark):
    # Made-up lines and change rounds for the test.
    base = spark.createDataFrame([(1, None, 2.5, 10, 0.0), (1, None, 2.5, 10, 0.0), (2, 5, 1.0, 40, None)],
                                 LINE_SCHEMA)
    changes = spark.createDataFrame([
        (1, 1, "delete", 1, None, 2.5, 10, 0.0),    # removes one of two identical rows
        (2, 1, "delete", 9, 9, 9.0, 9, 9.0),        # names nothing: no effect
        (3, 2, "delete", 2, 5, 1.0, 40, None),      # deletes the last copy
        (4, 2, "delete", 2, 5, 1.0, 40, None),      # nothing left to delete
        (5, 3, "insert", 2, 5, 1.0, 40, None),      # inserted again after the clamp
        (5, 3, "insert", 2, 5, 1.0, 40, None),      # a redelivered copy counts once
    ], CHANGE_SCHEMA)
    after = ch.apply_rounds(ch.line_counts(base), ch.distinct_changes(changes))
    got = {(r.order_id, r.product_id): r.copies for r in after.collect()}
    assert got == {(1, None): 1, (2, 5): 1}
    stored, deltas = ch.line_counts(base), {}
    for n in (1, 2, 3):
        found = ch.round_deltas(stored, ch.distinct_changes(changes.where(F.col("round_no") == n)))
        deltas |= {(r.order_id, n): r.copies for r in found.collect()}
        stored = stored.union(found)
    assert deltas == {(1, 1): -1, (2, 2): -1, (2, 3): 1}


def test_applied_changes_are_not_applied_twice(spark):
    # A made-up line and change for the test.
    base = spark.createDataFrame([(1, 1, 1.0, 50, 0.0)], LINE_SCHEMA)
    changes = spark.createDataFrame([(1, 1, "insert", 1, 1, 1.0, 50, 0.0)], CHANGE_SCHEMA)
    once = ch.apply_rounds(ch.line_counts(base), ch.distinct_changes(changes))
    applied = changes.select("change_id")
    again = ch.apply_rounds(once.select(*once.columns), ch.distinct_changes(changes, applied))
    assert spark_bag(once) == spark_bag(again)


def test_total_text_files_are_capped(spark, odd_dir):
    out = files.order_total_text_files(spark, odd_dir)
    path = out.inputFiles()[0].rsplit("/", 1)[0]
    sizes = fs.file_sizes(spark, path)
    assert sizes and max(sizes.values()) <= files.MAX_FILE_BYTES


def test_partitioned_sink_prunes_folders(spark, odd_dir):
    out = files.line_partitioned_sink(spark, odd_dir)
    one = out.where(F.col("input_number") == 3)
    read = [r[0] for r in one.select(F.input_file_name()).distinct().collect()]
    assert read and all("input_number=3" in f for f in read)


def test_keyed_table_replaces_only_touched_ranges(spark, scratch):
    """Upserts write the key ranges they touch and no others."""
    from orderpulse.sources import fs
    from orderpulse.streaming.sinks import KeyedTable
    table = KeyedTable(spark, f"{scratch}/t", "order_id", range_size=10)
    # Made-up keyed rows for the test.
    table.upsert(spark.createDataFrame([(1, 1), (15, 1), (25, 1)], "order_id long, v int"), 0)
    table.upsert(spark.createDataFrame([(2, 2), (15, 2)], "order_id long, v int"), 1)
    table.upsert(spark.createDataFrame([(2, 2), (15, 2)], "order_id long, v int"), 1)
    got = sorted(tuple(r) for r in table.read().select("order_id", "v").collect())
    assert got == [(1, 1), (2, 2), (15, 2), (25, 1)]
    assert set(fs.list_children(spark, f"{scratch}/t/batch_id=1", dirs=True)) == {"key_range=0", "key_range=1"}
    assert len(fs.file_sizes(spark, f"{scratch}/t/batch_id=1")) == 2


def test_keyed_table_ignores_an_unfinished_batch(spark, scratch):
    """A batch that stopped part way counts for nothing, and its retry starts from the state before it."""
    from orderpulse.streaming.sinks import KeyedTable, running_totals_writer
    table = KeyedTable(spark, f"{scratch}/t", "order_id", range_size=10)
    write = running_totals_writer(table, f"{scratch}/changes")
    # Made-up totals for the test.
    schema = "order_id long, input_number int, quantity long"
    write(spark.createDataFrame([(1, 0, 5), (11, 0, 7), (12, 0, 1), (13, 0, 2)], schema), 0)
    second = spark.createDataFrame([(1, 1, 6), (13, 1, 2), (14, 1, 3)], schema)
    want = [(1, 6), (11, 7), (12, 1), (13, 2), (14, 3)]
    for attempt in range(3):
        write(second, 1)
        assert sorted((r["order_id"], r["quantity"]) for r in table.read().collect()) == want
        changes = spark.read.parquet(f"{scratch}/changes/batch_id=1").collect()
        assert sorted((r["order_id"], r["quantity"]) for r in changes) == [(1, 6), (14, 3)]
        os.remove(f"{scratch}/t/batch_id=1/_SUCCESS")
        assert sorted(r["order_id"] for r in table.read().collect()) == [1, 11, 12, 13]


def test_keyed_table_reads_only_current_versions_of_touched_ranges(spark, scratch):
    from orderpulse.streaming.sinks import KeyedTable
    table = KeyedTable(spark, f"{scratch}/t", "order_id", range_size=10)
    # Made-up keyed rows for the test.
    rows = lambda *keys: spark.createDataFrame([(k, k) for k in keys], "order_id long, v long")
    table.upsert(rows(), 0)
    assert table.read() is None
    for batch, keys in enumerate([(1, 11, 21, None), (2, 12), (3,), (13,)], 1):
        table.upsert(rows(*keys), batch)
    read = {tuple(f.split("/")[-3:-1]) for f in table.touched(rows(5, 15), 4).inputFiles()}
    assert read == {("batch_id=3", "key_range=0"), ("batch_id=2", "key_range=1")}
    assert table.touched(rows(99), 5) is None
    assert sorted(r[0] or 0 for r in table.read().collect()) == [0, 1, 2, 3, 11, 12, 13, 21]


def test_emptied_ranges_stay_empty(spark, scratch):
    from orderpulse.streaming.sinks import KeyedTable
    table = KeyedTable(spark, f"{scratch}/t", "order_id", range_size=10)
    # Made-up keyed rows for the test.
    first = spark.createDataFrame([(1, 1), (11, 1)], "order_id long, v int")
    table.replace(first, 0)
    table.replace(first.where("order_id > 20"), 1, touched=first.where("order_id = 1"))
    assert [r["order_id"] for r in table.read().collect()] == [11]
    assert sorted(r["order_id"] for r in table.read(before=1).collect()) == [1, 11]


def test_clean_up_keeps_versions_that_readers_and_retries_need(spark, scratch):
    from orderpulse.streaming.sinks import KeyedTable, snapshot_writer, written_batches
    # Made-up keyed rows for the test.
    rows = lambda v, *keys: spark.createDataFrame([(k, v) for k in keys], "order_id long, v int")
    KeyedTable(spark, f"{scratch}/t", range_size=10).upsert(rows(0, 1, 11), 0)
    table = KeyedTable(spark, f"{scratch}/t", range_size=10, keep=2)
    for batch in range(1, 7):
        table.upsert(rows(batch, 1), batch)
        reader = table.read()
        if batch > 1:
            assert sorted(tuple(r) for r in earlier.collect()) == [(1, batch - 1), (11, 0)]
        earlier = reader
    table.upsert(rows(6, 1), 6)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 6), (11, 0)]
    held = [b for b in range(7) if "key_range=0" in fs.list_children(spark, f"{scratch}/t/batch_id={b}")]
    assert held == [0, 4, 5, 6]  # batch 0 was written by another object
    write = snapshot_writer(f"{scratch}/s", keep=2)
    for batch in (0, 1, 2, 3, 3, 4):
        write(rows(batch, 1), batch)
    assert written_batches(spark, f"{scratch}/s") == [2, 3, 4]


def test_every_round_has_a_view_even_without_changes(spark, small_dir, scratch):
    os.symlink(f"{small_dir}/order_lines.parquet", f"{scratch}/order_lines.parquet")
    spark.read.parquet(f"{small_dir}/line_changes.parquet").where("round_no < 3").write.parquet(f"{scratch}/line_changes.parquet")
    got = rounds.product_count_view_rounds(spark, scratch)
    assert sorted(r[0] for r in got.select("round_no").distinct().collect()) == [1, 2, 3, 4, 5]
    second, last = (got.where(F.col("round_no") == r).drop("round_no") for r in (2, 5))
    assert spark_bag(second) == spark_bag(last)


def test_a_round_can_be_retried_and_applied_later(spark, scratch):
    # Made-up lines and changes for the test.
    lines = spark.createDataFrame([(1, 7, 1.0, 10, 0.0), (5_000_000, 7, 1.0, 5, 0.0)], LINE_SCHEMA)
    changes = [spark.createDataFrame([(n, n, op, 1, 7, 1.0, 10, 0.0)], CHANGE_SCHEMA) for n, op in ((1, "insert"), (2, "delete"), (3, "delete"), (4, "delete"))]
    view = rounds.RefreshedView(spark, scratch, views.refresh_aggregate)
    view.create(lines, views.aggregate_state)
    for n in (1, 2, 2):
        view.apply(changes[n - 1], n)
    later = rounds.RefreshedView(spark, scratch, views.refresh_aggregate)
    for n in (3, 3, 4):
        later.apply(changes[n - 1], n)
    got = {r["round_no"]: (r["line_count"], r["sum_quantity"]) for r in views.aggregate_output(later.read(), "round_no").collect()}
    assert got == {1: (3, 25), 2: (2, 15), 3: (1, 5), 4: (1, 5)}


def test_a_round_replaces_only_the_ranges_it_changes(spark, scratch):
    # Made-up lines and changes for the test.
    line = lambda order, quantity=50: (order, 7, 1.0, quantity, 0.0)
    view = rounds.RefreshedSelection(spark, scratch, F.col("quantity") > 35, range_size=10)
    view.create(spark.createDataFrame([line(1), line(11), line(11), line(21), line(31, 5)], LINE_SCHEMA))
    steps = [[("delete", line(1))], [("insert", line(12)), ("insert", line(32, 5))], [], [("delete", line(11)), ("insert", line(2))]]
    for n in (1, 2, 2, 3, 4):
        rows = [(10 * n + i, n, op, *values) for i, (op, values) in enumerate(steps[n - 1])]
        view.apply(spark.createDataFrame(rows, CHANGE_SCHEMA), n)
    written = [fs.list_children(spark, f"{scratch}/view/batch_id={n}", dirs=True) for n in range(5)]
    assert written[1:] == [["key_range=0"], ["key_range=1"], [], ["key_range=0", "key_range=1"]]
    got = {}
    for r in view.read().collect():
        got.setdefault(r["round_no"], {})[r["order_id"]] = r["copies"]
    assert got == {1: {11: 2, 21: 1}, 2: {11: 2, 12: 1, 21: 1}, 3: {11: 2, 12: 1, 21: 1}, 4: {2: 1, 11: 1, 12: 1, 21: 1}}


def test_price_range_shrinks_when_its_line_goes(spark, scratch):
    # Made-up lines and changes for the test.
    line = lambda order, product, price: (order, product, price, 1, 0.0)
    view = rounds.RefreshedPriceRanges(spark, scratch, range_size=10)
    view.create(spark.createDataFrame([line(1, 1, 5.0), line(1, 1, 5.0), line(2, 1, 9.0), line(3, 25, 2.0), line(4, None, None)], LINE_SCHEMA))
    steps = [[line(2, 1, 9.0)], [line(1, 1, 5.0)], [line(1, 1, 5.0), line(4, None, None)]]
    for n in (1, 2, 2, 3):
        view.apply(spark.createDataFrame([(10 * n + i, n, "delete", *values) for i, values in enumerate(steps[n - 1])], CHANGE_SCHEMA), n)
    got = {}
    for r in view.read().collect():
        got.setdefault(r["round_no"], {})[r["product_id"]] = (r["min_price"], r["max_price"], r["order_count"])
    rest = {25: (2.0, 2.0, 1), None: (None, None, 1)}
    assert got == {1: {1: (5.0, 5.0, 1), **rest}, 2: {1: (5.0, 5.0, 1), **rest}, 3: {25: rest[25]}}
    assert fs.list_children(spark, f"{scratch}/prices/batch_id=1", dirs=True) == ["key_range=0"]


def test_appended_orders_are_in_both_tables(spark, small_dir, scratch):
    orders, lines = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("order_records", "order_lines"))
    added, before, after = rounds.append_order_rounds(spark, orders, lines, f"{scratch}/orders", f"{scratch}/lines")
    assert added.count() == 1000 and after == before + 1000
    for old, path in ((orders, "orders"), (lines, "lines")):
        new = spark.read.parquet(f"{scratch}/{path}")
        assert new.columns == old.columns and new.count() == old.count() + 1000


def test_streamed_upserts_equal_the_batch_running_totals(spark, small_dir):
    """The update-mode stream emits exactly the changed totals the batch computation derives."""
    from orderpulse.operators.changelog import total_upserts
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    assert spark_bag(rounds.order_totals_upserts(spark, small_dir)) == spark_bag(total_upserts(lines))
