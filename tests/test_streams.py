"""Streaming jobs replayed batch by batch, against plain SQL of what they must return."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderpulse.plans import streams
from tests.conftest import assert_same_bag, spark_bag

CASES = [
    ("product_window_totals_stream", streams.product_window_totals_stream, streams.PRODUCT_WINDOW_TOTALS_SQL),
    ("checkpoint_restart", streams.checkpoint_restart, streams.PRODUCT_WINDOW_TOTALS_SQL),
    ("late_line_drop", streams.late_line_drop, streams.LATE_LINE_DROP_SQL),
    ("country_window_totals_stream", streams.country_window_totals_stream, streams.COUNTRY_WINDOW_TOTALS_SQL),
    ("line_order_stream_join", streams.line_order_stream_join, streams.LINE_ORDER_STREAM_JOIN_SQL),
    ("line_order_join_two_watermarks", streams.line_order_join_two_watermarks, streams.LINE_ORDER_STREAM_JOIN_SQL),
    ("batch_tagged_lines", streams.batch_tagged_lines, streams.BATCH_TAGGED_LINES_SQL),
    ("large_line_csv_sink", streams.large_line_csv_sink, streams.LARGE_LINE_CSV_SINK_SQL),
    ("line_csv_stream_read", streams.line_csv_stream_read, streams.LINE_CSV_STREAM_READ_SQL),
    ("product_running_totals", streams.product_running_totals, streams.PRODUCT_RUNNING_TOTALS_SQL),
    ("top_product_arrival_totals", streams.top_product_arrival_totals, streams.TOP_PRODUCT_ARRIVAL_TOTALS_SQL),
    ("monotonic_watermark_windows", streams.monotonic_watermark_windows, streams.MONOTONIC_WATERMARK_WINDOWS_SQL),
    ("order_window_text_files", streams.order_window_text_files, streams.ORDER_WINDOW_TEXT_FILES_SQL),
    ("headerless_line_backlog", streams.headerless_line_backlog, streams.HEADERLESS_LINE_BACKLOG_SQL),
    ("products_ordered_together", streams.products_ordered_together, streams.PRODUCTS_ORDERED_TOGETHER_SQL),
    ("text_line_stream", streams.text_line_stream, streams.TEXT_LINE_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, small_dir, name, job, sql):
    assert_same_bag(job(spark, small_dir), small_dir, sql)


def test_last_backlog_is_the_orphan_lines(spark, odd_dir):
    from orderpulse.plans import batch
    backlog = streams.headerless_line_backlog(spark, odd_dir)
    last = backlog.agg(F.max("input_number")).first()[0]
    orphans = batch.orphan_lines(spark, odd_dir)
    assert spark_bag(backlog.where(F.col("input_number") == last).select(*orphans.columns)) == spark_bag(orphans)


def test_published_part_of_corrections_is_what_the_stream_published(spark, small_dir):
    from orderpulse.functions.windows import second_label
    from orderpulse.plans import batch
    fixes = batch.country_window_corrections(spark, small_dir).withColumn("time_string", second_label(F.col("window_start")))
    published = streams.country_window_totals_stream(spark, small_dir)
    both = fixes.join(published, (fixes.time_string == published.time_string) & fixes.ship_country.eqNullSafe(published.ship_country), "left")
    rows = both.select("published_quantity", "sum_quantity", "full_quantity", "dropped_pairs").collect()
    assert rows and all(r["published_quantity"] == r["sum_quantity"] for r in rows)
    assert any(r["published_quantity"] is not None for r in rows) and any(r["published_quantity"] != r["full_quantity"] for r in rows)


def test_top_groups_need_no_totals_of_earlier_batches(spark, scratch):
    from orderpulse.operators.aggregates import totals_by
    from orderpulse.streaming import sinks
    schema = "position INT, product_id INT, input_number INT, sum_quantity BIGINT"
    write = sinks.merged_top_writer(f"{scratch}/top", [F.desc("sum_quantity")], 2, lambda df: totals_by(df, ["product_id", "input_number"]), schema)
    # Made-up lines for the test; batch 1 is delivered twice.
    for batch, rows in enumerate([[(1, 5), (1, 4), (2, 7), (3, 1)], [(1, 8), (4, 20)], [(5, 1)]]):
        for _ in range(1 + batch % 2):
            write(spark.createDataFrame([(p, batch, q) for p, q in rows], "product_id int, input_number int, quantity int"), batch)
    tops = [sinks.latest_snapshot(spark, f"{scratch}/top", "csv", schema, before=b + 1).orderBy("position").collect() for b in range(3)]
    assert [[tuple(r)[1:] for r in top] for top in tops] == [[(1, 0, 9), (2, 0, 7)], [(4, 1, 20), (1, 0, 9)], [(4, 1, 20), (1, 0, 9)]]


def test_open_windows_are_refreshed_from_stored_parts(spark, scratch):
    from orderpulse.streaming import jobs, sinks
    keys = ["ship_country", "window_start", "window_end"]
    write = sinks.window_totals_writer(f"{scratch}/parts", f"{scratch}/refreshed", keys, jobs.arrival_country_totals)
    # Made-up pairs for the test: batches arrive at 8:00:05, 8:00:20 (delivered twice) and 8:02.
    for batch, (second, rows) in enumerate([(5, [("Spain", 1), ("Peru", 2)]), (20, [("Spain", 10)]), (120, [("Spain", 100)])]):
        at = dt.datetime(2024, 3, 4, 8) + dt.timedelta(seconds=second)
        for _ in range(1 + batch % 2):
            write(spark.createDataFrame([(c, q, at) for c, q in rows], "ship_country string, quantity int, arrival_ts timestamp"), batch)
    refreshed = [{(r["ship_country"], r["window_start"].strftime("%M:%S")): r["sum_quantity"] for r in spark.read.parquet(f"{scratch}/refreshed/batch_id={b}").collect()}
                 for b in range(3)]
    assert refreshed[1] == {("Spain", "00:00"): 11, ("Peru", "00:00"): 2, ("Spain", "00:15"): 10}
    assert set(refreshed[2].values()) == {100}


def test_arrival_stamps_follow_batches(spark, small_dir):
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = streams.arrival_stamp(spark, small_dir)
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    per_batch = out.groupBy("input_number").agg(F.countDistinct("arrival_ts").alias("n"),
                                                F.min("arrival_ts").alias("t")).orderBy("input_number").collect()
    assert all(r.n == 1 for r in per_batch)
    stamps = [r.t for r in per_batch]
    assert stamps == sorted(stamps) and started <= stamps[0] and stamps[-1] <= ended


def test_processing_time_windows_cover_every_line(spark, small_dir):
    out = streams.processing_time_product_windows(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/order_lines.parquet").agg(F.sum("quantity")).first()[0]
    assert out.agg(F.sum("sum_quantity")).first()[0] == 2 * total


def test_wall_clock_country_windows_cover_every_pair(spark, small_dir):
    lines, headers = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("order_lines", "order_records"))
    pairs = lines.join(headers.select("order_id", "ship_country"), "order_id").groupBy("ship_country").agg(F.sum("quantity")).collect()
    got = streams.processing_time_country_windows(spark, small_dir, "2 seconds", "1 second").groupBy("ship_country").agg(F.sum("sum_quantity")).collect()
    assert {r[0]: r[1] for r in got} == {r[0]: r[1] and 2 * r[1] for r in pairs}


def test_joined_lines_still_carry_their_watermark(spark, scratch):
    from orderpulse.schemas import ORDER_LINES, ORDER_RECORDS
    from orderpulse.streaming import jobs
    lines, headers = (spark.readStream.schema(s).parquet(scratch) for s in (ORDER_LINES, ORDER_RECORDS))
    joined = jobs.line_order_join_stream(lines, headers, header_watermark="5 seconds")
    assert joined.schema["entry_ts"].metadata == lines.withWatermark("entry_ts", "5 seconds").schema["entry_ts"].metadata != {}


def test_flagship_rows_come_sorted_by_window_start(spark, small_dir):
    rows = streams.product_window_totals_stream(spark, small_dir).collect()
    starts = [r.window_start for r in rows]
    assert starts == sorted(starts)


def test_live_product_totals_pick_up_new_files(spark, small_dir, scratch):
    """The long-running job refreshes its snapshot as files land in the watched folders."""
    from orderpulse.sources import files as src
    from orderpulse.streaming import live, sinks
    from orderpulse.streaming.replay import new_feed, publish
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    feed = new_feed(spark, scratch, "lines")
    src.write_line_csv_by_batch(lines, feed.staging)
    publish(spark, [feed], 0)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    query = live.start_product_totals(spark, feed.source, out, ck, every="1 second")
    try:
        query.processAllAvailable()
        publish(spark, [feed], 1)
        query.processAllAvailable()
    finally:
        query.stop()
    snapshot = sinks.latest_snapshot(spark, out)
    want = lines.where("input_number <= 1").agg(F.sum("quantity")).first()[0]
    assert snapshot.agg(F.sum("sum_quantity")).first()[0] == 2 * want


def test_live_order_totals_text_writes_capped_lines(spark, small_dir, scratch):
    """Raw text files in a watched folder become order,quantity lines and a quarantine of bad lines."""
    from orderpulse.sources import fs
    from orderpulse.streaming import live
    text = spark.read.parquet(f"{small_dir}/line_text.parquet")
    watched = f"{scratch}/text"
    text.select("value").write.text(f"{scratch}/staged")
    fs.mkdirs(spark, watched)
    for name in fs.list_children(spark, f"{scratch}/staged", dirs=False):
        if not name.startswith(("_", ".")):
            fs.move(spark, f"{scratch}/staged/{name}", f"{watched}/{name}")
    main, side = live.start_order_totals_text(spark, watched, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck",
                                              every="1 second")
    try:
        main.processAllAvailable()
        side.processAllAvailable()
    finally:
        main.stop()
        side.stop()
    bad = spark.read.parquet(f"{scratch}/bad").count()
    assert 0 < bad < text.count()
    sizes = fs.file_sizes(spark, f"{scratch}/out")
    assert all(size <= 10 * 1024 for size in sizes.values())


def test_two_watermark_country_totals_only_drop_late_pairs(spark, small_dir):
    """Each emitted window total is the batch total for that window less pairs dropped as late."""
    from orderpulse.plans import batch
    got = streams.country_window_totals_two_watermarks(spark, small_dir).alias("g")
    full = batch.country_sliding_totals(spark, small_dir).select(
        "ship_country", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("time_string"),
        F.col("sum_quantity").alias("full"), F.lit(True).alias("present")).alias("f")
    cond = [F.col("g.ship_country").eqNullSafe(F.col("f.ship_country")),
            F.col("g.time_string") == F.col("f.time_string")]
    joined = got.join(full, cond, "left")
    assert got.count() > 0
    assert joined.where(F.col("present").isNull()).count() == 0
    assert joined.where(F.col("sum_quantity") > F.col("full")).count() == 0
    assert joined.where(F.col("full").isNull() & F.col("sum_quantity").isNotNull()).count() == 0


def test_restart_resumes_without_reprocessing(spark, small_dir, scratch):
    """Stopping after batch 2 and restarting reads every line exactly once across both runs."""
    from orderpulse.streaming import jobs, sinks
    from orderpulse.streaming.replay import replay, staged_batches
    feed = streams.stage_lines_csv(spark, small_dir, scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def start(trigger):
        result = jobs.product_window_totals_stream(streams.line_stream(spark, feed))
        return jobs.start(result, "complete", ck, trigger, foreach_batch=sinks.snapshot_writer(out))

    batches = staged_batches(spark, feed)
    first = replay(spark, [feed], start, [b for b in batches if b <= 2], flush=False)
    second = replay(spark, [feed], start, [b for b in batches if b > 2])
    total = spark.read.parquet(f"{small_dir}/order_lines.parquet").count()
    assert sum(p["numInputRows"] for p in first + second) == total
    assert min(p["batchId"] for p in second) > max(p["batchId"] for p in first if p["numInputRows"])


def test_streamed_changelog_equals_batch_changelog(spark, small_dir, scratch):
    """The update-mode changelog sink emits the same rows as the changelog computed over all batches."""
    from orderpulse.operators.changelog import total_changelog
    from orderpulse.streaming import jobs, sinks
    from orderpulse.streaming.replay import replay
    from tests.conftest import spark_bag
    feed = streams.stage_lines_csv(spark, small_dir, scratch)
    table = sinks.KeyedTable(spark, f"{scratch}/totals", "order_id", range_size=1000)
    totals = jobs.order_totals_stream(streams.line_stream(spark, feed))
    writer = sinks.running_totals_writer(table, f"{scratch}/changelog", changelog=True)
    replay(spark, [feed], lambda trigger: jobs.start(totals, "update", f"{scratch}/ck", trigger,
                                                     foreach_batch=writer))
    got = spark.read.parquet(f"{scratch}/changelog").select("order_id", "input_number", "op", "quantity")
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    assert spark_bag(got) == spark_bag(total_changelog(lines))


def test_order_join_keeps_its_rows_in_files_and_can_repeat_a_batch(spark, scratch):
    from orderpulse.schemas import ORDER_LINES, ORDER_RECORDS
    from orderpulse.streaming import jobs
    from orderpulse.streaming.order_join import OrderJoin
    from orderpulse.streaming.replay import replay_stateless
    at = dt.datetime(2024, 3, 4, 8)
    # Made-up deliveries for the test: headers come before, with and after their lines, and order 4 gets none.
    lines = spark.createDataFrame([(o, 1, 1.0, q, 0.0, b, at) for o, q, b in [(1, 5, 0), (2, 7, 0), (4, 9, 0), (3, 1, 1), (2, 8, 2)]], ORDER_LINES)
    headers = spark.createDataFrame([{"order_id": o, "ship_country": c, "input_number": b, "entry_ts": at}
                                     for o, c, b in [(1, "Peru", 0), (3, "Chile", 0), (2, "Spain", 1)]], ORDER_RECORDS)
    feeds = [streams.stage_parquet(lines, scratch, "lines"), streams.stage_parquet(headers, scratch, "orders")]
    sides = [spark.readStream.schema(s).parquet(f.source) for s, f in zip((ORDER_LINES, ORDER_RECORDS), feeds)]
    join = OrderJoin(spark, f"{scratch}/join")

    def twice(df, batch_id):
        join.apply(df, batch_id)
        join.apply(df, batch_id)

    deliveries = jobs.line_order_join_stream(*sides)
    progress = replay_stateless(spark, feeds, lambda trigger: jobs.start(deliveries, "append", f"{scratch}/ck", trigger, foreach_batch=twice))
    assert not any(p["stateOperators"] for p in progress)
    pairs = spark.read.parquet(join.pairs).select("batch_id", "order_id", "ship_country", "quantity").collect()
    assert sorted(map(tuple, pairs)) == [(0, 1, "Peru", 5), (1, 2, "Spain", 7), (1, 3, "Chile", 1), (2, 2, "Spain", 8)]
    assert [r["order_id"] for r in join.waiting_lines().collect()] == [4]


def test_order_join_leaves_out_lines_behind_both_sides(spark, scratch):
    from orderpulse.streaming.order_join import OrderJoin
    join = OrderJoin(spark, f"{scratch}/join", delay_s=5)
    at = lambda second: dt.datetime(2024, 3, 4, 8) + dt.timedelta(seconds=second)
    # Made-up deliveries for the test: by batch 2, lines have come to second 100 and headers to second 60.
    for batch, rows in enumerate([[(True, 1, 1, None, at(100)), (False, 1, None, "Peru", at(60))], [(True, 1, 2, None, at(1))],
                                  [(True, 1, 3, None, at(55)), (True, 1, 4, None, at(56))]]):
        df = spark.createDataFrame(rows, "is_line boolean, order_id long, quantity int, ship_country string, entry_ts timestamp")
        join.apply(df.withColumn("employee_id", F.lit(1)), batch)
    assert sorted(r["quantity"] for r in spark.read.parquet(join.pairs).collect()) == [1, 2, 4]


def test_text_files_are_filled_up_to_their_greatest_size(spark, scratch):
    from orderpulse.sources import fs
    from orderpulse.streaming.sinks import text_lines_writer
    lines = spark.range(4000).select(F.format_string("%d,7", F.col("id") + 10000).alias("line")).coalesce(1)
    text_lines_writer(f"{scratch}/out", max_file_bytes=1000)(lines, 0)
    sizes = [s for name, s in fs.file_sizes(spark, f"{scratch}/out").items() if "part-" in name]
    assert len(sizes) == 32 and max(sizes) == 1000 and sum(sizes) == 32000
