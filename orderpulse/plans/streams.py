"""Streaming jobs, backfilled from the stored tables one delivery batch per micro-batch.

Each job stages its input table as files split by delivery batch (one
distributed write), then replays the batches in ascending order into the
folder its stream watches, running the query to completion after each batch
from the same checkpoint. The result is what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.format import TEXT_FILE_MAX_BYTES, total_line
from orderpulse.functions.windows import second_label
from orderpulse.operators.aggregates import quantity_sum, totals_by
from orderpulse.schemas import LINE_COLUMNS, LINE_TEXT, ORDER_LINES, ORDER_RECORDS
from orderpulse.session import run_folder, utc_job
from orderpulse.sources import files, fs, tables
from orderpulse.streaming import jobs, sinks
from orderpulse.streaming.order_join import TIMED_PAIRS, OrderJoin
from orderpulse.streaming.product_pairs import ProductPairs
from orderpulse.streaming.replay import Feed, new_feed, replay, replay_stateless, staged_batches

DELAY_S = 5


# --- staging -----------------------------------------------------------------

def stage_lines_csv(spark: SparkSession, data_dir: str, run: str) -> Feed:
    """Order lines as headerless CSV, split by delivery batch, ready to replay."""
    feed = new_feed(spark, run, "lines")
    files.write_line_csv_by_batch(tables.order_lines(spark, data_dir), feed.staging)
    return feed


def stage_headers_text(spark: SparkSession, data_dir: str, run: str) -> Feed:
    """Order headers in the quoted dialect, split by delivery batch, ready to replay."""
    feed = new_feed(spark, run, "orders")
    files.write_header_text_by_batch(tables.order_records(spark, data_dir), feed.staging)
    return feed


def stage_parquet(df: DataFrame, run: str, name: str, batch_col: str = "input_number") -> Feed:
    """Any table as Parquet, split by delivery batch, ready to replay."""
    feed = new_feed(df.sparkSession, run, name)
    df.withColumn("batch", F.col(batch_col)).write.partitionBy("batch").parquet(feed.staging)
    return feed


def line_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    return files.stream_line_csv(spark, feed.source)


def record_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    return spark.readStream.schema(ORDER_RECORDS).parquet(feed.source)


# --- flagship: product window totals ------------------------------------------

def _product_window_totals(spark: SparkSession, data_dir: str, job: str, stop_after: int | None) -> DataFrame:
    run = run_folder(spark, job)
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/snapshots", f"{run}/checkpoint"

    def start_query(trigger):
        # Built afresh for every start, as a restarted job would rebuild it.
        result = jobs.product_window_totals_stream(line_stream(spark, feed))
        return jobs.start(result, "complete", checkpoint, trigger, foreach_batch=sinks.snapshot_writer(out))

    batches = staged_batches(spark, feed)
    if stop_after is None:
        replay(spark, [feed], start_query, batches)
    else:
        replay(spark, [feed], start_query, [b for b in batches if b <= stop_after], flush=False)
        replay(spark, [feed], start_query, [b for b in batches if b > stop_after])
    return sinks.latest_snapshot(spark, out).orderBy("window_start", "product_id")


@utc_job
def product_window_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per product in 20 s windows every 10 s, kept current as line batches stream in."""
    return _product_window_totals(spark, data_dir, "product_window_totals", None)


@utc_job
def checkpoint_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-window stream stopped after batch 2 and resumed from its checkpoint."""
    return _product_window_totals(spark, data_dir, "product_window_totals_restart", 2)


@utc_job
def processing_time_product_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product window totals on wall-clock arrival time (each micro-batch stamps its rows)."""
    run = run_folder(spark, "processing_time_windows")
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/snapshots", f"{run}/checkpoint"
    result = jobs.processing_time_windows_stream(line_stream(spark, feed))
    replay(spark, [feed], lambda trigger: jobs.start(result, "complete", checkpoint, trigger,
                                             foreach_batch=sinks.snapshot_writer(out)))
    return sinks.latest_snapshot(spark, out)


@utc_job
def processing_time_country_windows(spark: SparkSession, data_dir: str, size: str = "30 seconds",
                                    slide: str = "15 seconds") -> DataFrame:
    """Country totals over the stream join, in windows of wall-clock arrival, refreshed after every batch.

    Each batch's pairs are totalled on their own and merged with the stored totals.
    """
    run = run_folder(spark, "processing_time_country_windows")
    lines_feed = stage_lines_csv(spark, data_dir, run)
    orders_feed = stage_parquet(tables.order_records(spark, data_dir), run, "orders")
    parts, keys = f"{run}/parts", ["ship_country", "window_start", "window_end"]
    write = sinks.window_totals_writer(parts, f"{run}/refreshed", keys, lambda pairs: jobs.arrival_country_totals(pairs, size, slide))
    deliveries = jobs.arrival_stamped(jobs.line_order_join_stream(line_stream(spark, lines_feed), record_stream(spark, orders_feed)))
    join = OrderJoin(spark, f"{run}/join", write)
    replay_stateless(spark, [lines_feed, orders_feed],
                     lambda trigger: jobs.start(deliveries, "append", f"{run}/checkpoint", trigger, foreach_batch=join.apply))
    return sinks.merged_totals(spark.read.parquet(parts), keys).select("ship_country", second_label(F.col("window_start")).alias("time_string"), "sum_quantity")


# --- append-mode windows with lateness --------------------------------------------

@utc_job
def late_line_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s product windows finalized once with a 5 s watermark; lines arriving after their window closed drop."""
    run = run_folder(spark, "late_line_drop")
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    result = jobs.product_window_totals_stream(line_stream(spark, feed), size="10 seconds", slide=None, sort=False)
    replay(spark, [feed], lambda trigger: jobs.start(result, "append", checkpoint, trigger, fmt="parquet", path=out))
    return spark.read.parquet(out)


def _country_window_totals(spark: SparkSession, run: str, feeds: list[Feed], headers: DataFrame, both_timed: bool) -> DataFrame:
    """Join both feeds, batch by batch, then total the stored pairs as a stream of the same batches."""
    header_watermark = f"{DELAY_S} seconds" if both_timed else None
    pairs = new_feed(spark, f"{run}/windows", "pairs", folder_col="batch_id")
    join = OrderJoin(spark, f"{run}/join", delay_s=DELAY_S if both_timed else None)
    join.write = join.timed_pairs_writer(pairs.staging)
    deliveries = jobs.line_order_join_stream(line_stream(spark, feeds[0]), headers, header_watermark=header_watermark)
    replay_stateless(spark, feeds, lambda trigger: jobs.start(deliveries, "append", f"{run}/join_checkpoint", trigger, foreach_batch=join.apply))
    out = f"{run}/output"
    result = jobs.country_window_totals_stream(spark.readStream.schema(TIMED_PAIRS).parquet(pairs.source), header_watermark=header_watermark)
    replay(spark, [pairs], lambda trigger: jobs.start(result, "append", f"{run}/checkpoint", trigger, fmt="parquet", path=out))
    return spark.read.parquet(out)


@utc_job
def country_window_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines joined to headers as two streams, then quantity per country in 30 s windows every 15 s."""
    run = run_folder(spark, "country_window_totals")
    feeds = [stage_lines_csv(spark, data_dir, run), stage_headers_text(spark, data_dir, run)]
    headers = jobs.headers_from_text_stream(files.stream_text_lines(spark, feeds[1].source))
    return _country_window_totals(spark, run, feeds, headers, both_timed=False)


@utc_job
def country_window_totals_two_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country window totals over the stream join with a 5 s watermark on each side's own entry time."""
    run = run_folder(spark, "country_window_totals_two_watermarks")
    feeds = [stage_lines_csv(spark, data_dir, run), stage_parquet(tables.order_records(spark, data_dir), run, "orders")]
    return _country_window_totals(spark, run, feeds, record_stream(spark, feeds[1]), both_timed=True)


def _stream_join(spark: SparkSession, data_dir: str, job: str, header_watermark: str | None) -> DataFrame:
    run = run_folder(spark, job)
    lines_feed = stage_lines_csv(spark, data_dir, run)
    orders_feed = stage_parquet(tables.order_records(spark, data_dir), run, "orders")
    deliveries = jobs.line_order_join_stream(line_stream(spark, lines_feed), record_stream(spark, orders_feed),
                                             header_watermark=header_watermark)
    join = OrderJoin(spark, f"{run}/join")
    replay_stateless(spark, [lines_feed, orders_feed],
                     lambda trigger: jobs.start(deliveries, "append", f"{run}/checkpoint", trigger, foreach_batch=join.apply))
    return spark.read.parquet(join.pairs).drop("batch_id")


@utc_job
def line_order_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and order headers joined as two streams, whichever side arrives first."""
    return _stream_join(spark, data_dir, "line_order_stream_join", None)


@utc_job
def line_order_join_two_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream join with a 5 s watermark on each side's own entry time."""
    return _stream_join(spark, data_dir, "line_order_join_two_watermarks", "5 seconds")


@utc_job
def headerless_line_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines the stream join still holds without a header, after every batch, read from its saved state."""
    run = run_folder(spark, "headerless_line_backlog")
    feeds = [stage_lines_csv(spark, data_dir, run), stage_parquet(tables.order_records(spark, data_dir), run, "orders")]
    deliveries = jobs.line_order_join_stream(line_stream(spark, feeds[0]), record_stream(spark, feeds[1]))
    join = OrderJoin(spark, f"{run}/join")
    for b in sorted({b for feed in feeds for b in staged_batches(spark, feed)}):
        replay_stateless(spark, feeds, lambda trigger: jobs.start(deliveries, "append", f"{run}/checkpoint", trigger, foreach_batch=join.apply), [b])
        join.waiting_lines().write.parquet(f"{run}/backlog/input_number={b}")
    return spark.read.parquet(f"{run}/backlog").select("input_number", "order_id", "line_count", "sum_quantity", "oldest_entry_ts")


# --- per-batch sinks ---------------------------------------------------------------

@utc_job
def arrival_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed line stamped with the processing time of its micro-batch."""
    run = run_folder(spark, "arrival_stamp")
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    result = jobs.arrival_stamped(line_stream(spark, feed))
    replay(spark, [feed], lambda trigger: jobs.start(result, "append", checkpoint, trigger, fmt="parquet", path=out))
    return spark.read.parquet(out).select(*LINE_COLUMNS, "arrival_ts")


@utc_job
def batch_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch handed to a writer with its batch id; a retried batch replaces its output."""
    run = run_folder(spark, "batch_tagged_lines")
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    writer = sinks.snapshot_writer(out, transform=sinks.tag_with_batch)
    lines = line_stream(spark, feed)
    replay(spark, [feed], lambda trigger: jobs.start(lines, "append", checkpoint, trigger, foreach_batch=writer))
    return spark.read.parquet(out).select(*LINE_COLUMNS, F.col("batch_id").cast("bigint"))


@utc_job
def large_line_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with quantity over 35 streamed into CSV files, stopped after batch 2 and resumed."""
    run = run_folder(spark, "large_line_csv_sink")
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"

    def start_query(trigger):
        result = jobs.large_lines_stream(line_stream(spark, feed))
        return jobs.start(result, "append", checkpoint, trigger, fmt="csv", path=out,
                          options=files.CSV_OPTIONS)

    batches = staged_batches(spark, feed)
    replay(spark, [feed], start_query, [b for b in batches if b <= 2], flush=False)
    replay(spark, [feed], start_query, [b for b in batches if b > 2])
    return spark.read.schema(ORDER_LINES).options(**files.CSV_OPTIONS).csv(out)


@utc_job
def line_csv_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless order-line CSV files read as a stream with the fixed schema, drained."""
    run = run_folder(spark, "line_csv_stream_read")
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    lines = line_stream(spark, feed)
    replay(spark, [feed], lambda trigger: jobs.start(lines, "append", checkpoint, trigger, fmt="parquet", path=out))
    return spark.read.parquet(out).select(*LINE_COLUMNS)


@utc_job
def product_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per product refreshed after every micro-batch, each refreshed result kept."""
    run = run_folder(spark, "product_running_totals")
    feed = stage_lines_csv(spark, data_dir, run)
    out, checkpoint = f"{run}/snapshots", f"{run}/checkpoint"
    totals = line_stream(spark, feed).groupBy("product_id").agg(
        quantity_sum().alias("sum_quantity"), F.max("input_number").alias("_latest"))

    def label(df: DataFrame, batch_id: int) -> DataFrame:
        # Batches arrive in ascending order, so the newest batch number seen is this batch's.
        latest = df.agg(F.max("_latest")).first()[0]
        return df.select(F.lit(latest).cast("int").alias("input_number"), "product_id", "sum_quantity")

    write_labelled = sinks.snapshot_writer(out, transform=label)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()  # the totals are read twice
        write_labelled(df, batch_id)
        df.unpersist()

    replay(spark, [feed], lambda trigger: jobs.start(totals, "complete", checkpoint, trigger,
                                             foreach_batch=write))
    return spark.read.parquet(out).select("input_number", "product_id", "sum_quantity")


TOP_SCHEMA = "position INT, product_id INT, input_number INT, sum_quantity BIGINT"


@utc_job
def top_product_arrival_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest (product, arrival batch) totals, refreshed and written as CSV after every batch."""
    run = run_folder(spark, "top_product_arrival_totals")
    feed = stage_lines_csv(spark, data_dir, run)
    out, options = f"{run}/top10", {"header": "false"}
    order = [F.col("sum_quantity").desc_nulls_last(), F.col("input_number").asc(), F.col("product_id").asc_nulls_last()]
    write = sinks.merged_top_writer(out, order, 10, lambda lines: totals_by(lines, ["product_id", "input_number"]), TOP_SCHEMA, options)
    lines = line_stream(spark, feed)
    replay(spark, [feed], lambda trigger: jobs.start(lines, "append", f"{run}/checkpoint", trigger, foreach_batch=write))
    return sinks.latest_snapshot(spark, out, fmt="csv", schema=TOP_SCHEMA, options=options)


@utc_job
def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products, the orders that contain both, kept current as batches of lines arrive."""
    run = run_folder(spark, "products_ordered_together")
    feed = stage_lines_csv(spark, data_dir, run)
    counts = ProductPairs(spark, f"{run}/state")
    lines = line_stream(spark, feed)
    replay(spark, [feed], lambda trigger: jobs.start(lines, "append", f"{run}/checkpoint", trigger, foreach_batch=counts.apply))
    return counts.read()


# --- text streams ------------------------------------------------------------------

@utc_job
def monotonic_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines per 10 s window of receipt time; windows close as receipt time passes their end."""
    run = run_folder(spark, "monotonic_watermark_windows")
    feed = stage_parquet(tables.line_text(spark, data_dir), run, "line_text")
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    text = spark.readStream.schema(LINE_TEXT).parquet(feed.source)
    result = jobs.line_count_windows(text)
    replay(spark, [feed], lambda trigger: jobs.start(result, "append", checkpoint, trigger, fmt="parquet", path=out))
    return spark.read.parquet(out)


@utc_job
def order_window_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line text parsed as a stream, totalled per order in 30 s windows every 10 s, written as text lines.

    Each micro-batch's closed windows become ``order_id,quantity`` lines in a
    new set of text files of at most 10 KiB, and the same rows with their
    window go to a Parquet table, both keyed by batch id so a restart neither
    loses nor repeats lines. Invalid lines go to a quarantine table by a
    second query on the same stream. The returned rows are that table.
    """
    run = run_folder(spark, "order_window_text_files")
    feed = stage_parquet(tables.line_text(spark, data_dir), run, "line_text")
    quarantine = f"{run}/quarantine"
    text = spark.readStream.schema(LINE_TEXT).parquet(feed.source)
    parsed = jobs.parsed_line_text_stream(text)
    totals = jobs.order_window_totals_from_text(parsed) \
        .withColumn("line", total_line(F.col("order_id"), F.col("quantity")))
    rejected = parsed.where(~F.col("valid")).select("line_id", "input_number", "value")
    writer = sinks.text_lines_writer(f"{run}/lines", f"{run}/rows", max_file_bytes=TEXT_FILE_MAX_BYTES)

    def start_queries(trigger):
        side = jobs.start(rejected, "append", f"{run}/checkpoint_quarantine", trigger, fmt="parquet",
                          path=quarantine)
        return [side, jobs.start(totals, "append", f"{run}/checkpoint", trigger, foreach_batch=writer)]

    replay(spark, [feed], start_queries)
    return spark.read.parquet(f"{run}/rows").select("window_start", "window_end", "order_id", "quantity", "line")


@utc_job
def text_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines arriving as files, one file set per delivery batch, read as a replayable stream."""
    run = run_folder(spark, "text_line_stream")
    feed = new_feed(spark, run, "text")
    files.write_text_by_batch(tables.line_text(spark, data_dir), F.col("value"), feed.staging)
    out, checkpoint = f"{run}/output", f"{run}/checkpoint"
    # Each delivery batch is published in its own folder, named b<batch>.
    stream = files.stream_text_lines(spark, feed.source).select(
        F.regexp_extract("file_path", r"/b([0-9]+)/text/[^/]*$", 1).cast("int").alias("input_number"), "value")
    replay(spark, [feed], lambda trigger: jobs.start(stream, "append", checkpoint, trigger, fmt="parquet", path=out))
    return spark.read.parquet(out)


# --- SQL statements of the results -------------------------------------------------------------------
# Complete mode ignores the watermark, so the final snapshot is the batch result.

def _windows(ts: str, size_s: int, slide_s: int) -> tuple[str, str, str]:
    n = size_s // slide_s
    step = slide_s * 1000000
    start = f"make_timestamp((epoch_us({ts}) // {step} - k) * {step})"
    end = f"make_timestamp((epoch_us({ts}) // {step} - k) * {step} + {size_s * 1000000})"
    return f", range(0, {n}) AS r(k)", start, end


_PW = _windows("entry_ts", 20, 10)
PRODUCT_WINDOW_TOTALS_SQL = f"""
SELECT {_PW[1]} AS window_start, {_PW[2]} AS window_end, product_id, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM order_lines{_PW[0]} GROUP BY ALL
"""

# Batch positions, the greatest line time up to each, and the lateness bound of
# each batch: rows whose window ends at or before M(position - 2) - 5 s drop.
_LINE_BATCH_BOUNDS = """
bm AS (SELECT input_number AS b, max(entry_ts) AS mb FROM order_lines GROUP BY input_number),
cm AS (SELECT b, row_number() OVER (ORDER BY b) - 1 AS pos,
              max(mb) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM bm),
bound AS (SELECT c.b, c.pos, p.m - INTERVAL 5 SECOND AS late_at FROM cm c LEFT JOIN cm p ON p.pos = c.pos - 2),
fin AS (SELECT max(m) - INTERVAL 5 SECOND AS closed_at FROM cm)
"""

_T10 = _windows("l.entry_ts", 10, 10)
LATE_LINE_DROP_SQL = f"""
WITH {_LINE_BATCH_BOUNDS},
w AS (SELECT {_T10[1]} AS window_start, {_T10[2]} AS window_end, l.product_id, l.quantity, l.input_number
      FROM order_lines l{_T10[0]})
SELECT window_start, window_end, product_id, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM w JOIN bound ON w.input_number = bound.b
WHERE (bound.late_at IS NULL OR window_end > bound.late_at) AND window_end <= (SELECT closed_at FROM fin)
GROUP BY window_start, window_end, product_id
"""

_CW = _windows("l.entry_ts", 30, 15)
COUNTRY_WINDOW_TOTALS_SQL = f"""
WITH {_LINE_BATCH_BOUNDS},
pairs AS (SELECT h.ship_country, l.quantity, {_CW[1]} AS window_start, {_CW[2]} AS window_end,
                 greatest(lb.pos, coalesce(hb.pos, 0)) AS pos
          FROM order_lines l JOIN order_records h ON l.order_id = h.order_id
          JOIN cm lb ON lb.b = l.input_number LEFT JOIN cm hb ON hb.b = h.input_number{_CW[0]})
SELECT p.ship_country, strftime(p.window_start, '%Y-%m-%d %H:%M:%S') AS time_string,
       CAST(sum(p.quantity) AS BIGINT) AS sum_quantity
FROM pairs p JOIN bound ON p.pos = bound.pos
WHERE (bound.late_at IS NULL OR p.window_end > bound.late_at) AND p.window_end <= (SELECT closed_at FROM fin)
GROUP BY p.ship_country, p.window_start
"""

LINE_ORDER_STREAM_JOIN_SQL = """
SELECT l.order_id, h.ship_country, h.employee_id, l.quantity, l.entry_ts
FROM order_lines l JOIN order_records h ON l.order_id = h.order_id
"""

HEADERLESS_LINE_BACKLOG_SQL = """
WITH b AS (SELECT input_number AS batch FROM order_lines UNION SELECT input_number FROM order_records)
SELECT batch AS input_number, order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS sum_quantity, min(entry_ts) AS oldest_entry_ts
FROM b JOIN order_lines l ON l.input_number <= batch
WHERE NOT EXISTS (SELECT 1 FROM order_records r WHERE r.order_id = l.order_id AND r.input_number <= batch)
GROUP BY batch, order_id
"""
PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
"""
LARGE_LINE_CSV_SINK_SQL = "SELECT * FROM order_lines WHERE quantity > 35"
LINE_CSV_STREAM_READ_SQL = "SELECT * FROM order_lines"
BATCH_TAGGED_LINES_SQL = """
SELECT *, CAST(dense_rank() OVER (ORDER BY input_number) - 1 AS BIGINT) AS batch_id FROM order_lines
"""
PRODUCT_RUNNING_TOTALS_SQL = """
WITH bs AS (SELECT DISTINCT input_number AS b FROM order_lines)
SELECT bs.b AS input_number, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS sum_quantity
FROM bs JOIN order_lines l ON l.input_number <= bs.b GROUP BY bs.b, l.product_id
"""
TOP_PRODUCT_ARRIVAL_TOTALS_SQL = """
WITH t AS (SELECT product_id, input_number, CAST(sum(quantity) AS BIGINT) AS sum_quantity
           FROM order_lines GROUP BY product_id, input_number)
SELECT CAST(row_number() OVER (ORDER BY sum_quantity DESC NULLS LAST, input_number, product_id NULLS LAST) AS INTEGER)
         AS position, product_id, input_number, sum_quantity
FROM t ORDER BY position LIMIT 10
"""

_MW = _windows("received_ts", 10, 10)
MONOTONIC_WATERMARK_WINDOWS_SQL = f"""
SELECT {_MW[1]} AS window_start, {_MW[2]} AS window_end, count(*) AS line_count
FROM line_text{_MW[0]} GROUP BY ALL
HAVING max({_MW[2]}) <= (SELECT make_timestamp(epoch_us(max(received_ts))) FROM line_text)
"""

TEXT_LINE_STREAM_SQL = "SELECT input_number, regexp_replace(value, '\\r$', '') AS value FROM line_text"


def order_window_text_files_sql() -> str:
    from orderpulse.plans.texts import _PARSED_LINES_SQL
    w = _windows("received_ts", 30, 10)
    return _PARSED_LINES_SQL + f"""
, x AS (SELECT {w[1]} AS window_start, {w[2]} AS window_end, order_id, quantity FROM v{w[0]} WHERE valid)
SELECT window_start, window_end, order_id, CAST(sum(quantity) AS BIGINT) AS quantity,
       concat(order_id, ',', CAST(sum(quantity) AS BIGINT)) AS line
FROM x WHERE window_end <= (SELECT make_timestamp(epoch_us(max(received_ts))) FROM line_text)
GROUP BY window_start, window_end, order_id
"""


ORDER_WINDOW_TEXT_FILES_SQL = order_window_text_files_sql()
