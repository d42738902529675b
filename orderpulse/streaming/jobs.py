"""Streaming jobs: windowed totals, stream-stream joins, running totals.

Each ``*_stream`` function turns streaming input DataFrames into the job's
streaming result; the ``start_*`` functions attach a sink and checkpoint and
start it. The live jobs run on a processing-time trigger (10 s or 15 s);
backfills and checks pass ``{"availableNow": True}`` to drain what is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.functions.parse import parse_headers, parse_line_columns
from orderpulse.functions.windows import second_label, time_window, window_bounds
from orderpulse.operators.aggregates import large_lines, quantity_sum


def start(df: DataFrame, mode: str, checkpoint: str, trigger: dict, fmt: str | None = None,
          path: str | None = None, foreach_batch=None, options: dict | None = None,
          partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a sink, output mode, trigger and checkpoint."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format(fmt).start(path)


# --- windowed totals ---------------------------------------------------------

def product_window_totals_stream(lines: DataFrame, size: str = "20 seconds", slide: str | None = "10 seconds",
                                 watermark: str = "5 seconds", time_col: str = "entry_ts",
                                 sort: bool = True) -> DataFrame:
    """Quantity per product in sliding windows on ``time_col`` with a watermark.

    In complete mode the watermark drops nothing and every trigger re-emits
    the whole result, sorted by window start; in append mode each window is
    emitted once after the watermark passes its end and later rows for it are
    dropped.
    """
    out = lines.withWatermark(time_col, watermark) \
        .groupBy(time_window(time_col, size, slide).alias("window"), "product_id") \
        .agg(quantity_sum().alias("sum_quantity")) \
        .select(*window_bounds(), "product_id", "sum_quantity")
    return out.orderBy("window_start") if sort else out


def processing_time_windows_stream(lines: DataFrame, key: str = "product_id", size: str = "20 seconds",
                                   slide: str = "10 seconds", watermark: str = "5 seconds") -> DataFrame:
    """Window totals on wall-clock arrival: every row is stamped with its micro-batch time."""
    stamped = lines.withColumn("arrival_ts", F.current_timestamp())
    return stamped.withWatermark("arrival_ts", watermark) \
        .groupBy(time_window("arrival_ts", size, slide).alias("window"), key) \
        .agg(quantity_sum().alias("sum_quantity")) \
        .select(*window_bounds(), key, "sum_quantity")


def arrival_country_totals(pairs: DataFrame, size: str = "30 seconds", slide: str = "15 seconds") -> DataFrame:
    """Quantity per ship country and window of wall-clock arrival: ship_country, window_start, window_end, sum_quantity."""
    return pairs.groupBy("ship_country", time_window("arrival_ts", size, slide).alias("window")) \
        .agg(quantity_sum().alias("sum_quantity")).select("ship_country", *window_bounds(), "sum_quantity")


def unmarked(stream: DataFrame, time_col: str, watermark: str) -> tuple[DataFrame, Column]:
    """``stream`` with a watermark that its time column doesn't show, and the column that shows it again.

    Spark's stream-stream join drops rows behind a watermark that it sees on
    its inputs, which without a time bound would lose pairs. It sees it by the
    metadata of the time column, so the join gets the column without them, and
    the returned column, selected from the join's output, puts them back.
    """
    timed = stream.withWatermark(time_col, watermark)
    plain = timed.withColumn(time_col, F.col(time_col).alias(time_col, metadata={}))
    return plain, F.col(time_col).alias(time_col, metadata=timed.schema[time_col].metadata)


def country_window_totals_stream(lines: DataFrame, headers: DataFrame | None = None, size: str = "30 seconds",
                                 slide: str = "15 seconds", watermark: str = "5 seconds",
                                 header_watermark: str | None = None) -> DataFrame:
    """Quantity per ship country and window over pairs of a line and a header.

    Append mode emits each window once, after the watermark passes its end; a
    pair whose window had already closed when it appeared is dropped. The
    watermark follows every line's time.

    With ``headers``, the two streams are joined here, and Spark holds both in
    memory for the whole run. Without, ``lines`` are the timed pairs that an
    ``OrderJoin`` has stored. These can also have a ``header_watermark`` on the
    headers' own time, and the slower side then holds back closing.
    """
    window = time_window("entry_ts", size, slide).alias("window")
    if headers is not None:
        # Only the columns the totals need enter the join state.
        timed, mark = unmarked(lines.select("order_id", "quantity", "entry_ts"), "entry_ts", watermark)
        pairs = timed.join(headers.select("order_id", "ship_country"), "order_id", "inner") \
            .select("ship_country", "quantity", mark, F.lit(True).alias("paired"))
    else:
        pairs = lines.where("is_line").withWatermark("entry_ts", watermark)
        if header_watermark:
            pairs = pairs.unionByName(lines.where("not is_line").withWatermark("entry_ts", header_watermark))
    return pairs.groupBy("ship_country", window).agg(quantity_sum().alias("sum_quantity"), F.max("paired").alias("has_pairs")) \
        .where("has_pairs").select("ship_country", second_label(F.col("window.start")).alias("time_string"), "sum_quantity")


def line_order_join_stream(lines: DataFrame, headers: DataFrame, watermark: str = "5 seconds",
                           header_watermark: str | None = None) -> DataFrame:
    """Lines and headers as one stream of deliveries, which ``OrderJoin.apply`` joins on order_id without a time bound.

    Spark's own join of two streams holds every row in memory if no time
    bound lets it forget any. Lines carry a watermark on ``entry_ts``. With
    ``header_watermark`` headers carry one on theirs, and the query's watermark
    is the lower of the two. Neither drops a row.
    """
    sides = lines.withWatermark("entry_ts", watermark).select(F.lit(True).alias("is_line"), "order_id", "quantity", "entry_ts")
    if header_watermark:
        headers = headers.withWatermark("entry_ts", header_watermark)
    known = ["order_id", "ship_country", *[c for c in ("employee_id", "entry_ts") if c in headers.columns and (c != "entry_ts" or header_watermark)]]
    return sides.unionByName(headers.select(F.lit(False).alias("is_line"), *known), allowMissingColumns=True)


def headers_from_text_stream(text: DataFrame) -> DataFrame:
    """Order headers parsed from a stream of header-dialect lines (empty numbers read as null)."""
    parsed = parse_headers(text, keep=(), null_numbers=True)
    return parsed.where("valid").drop("valid")


# --- text streams ------------------------------------------------------------

def parsed_line_text_stream(line_text: DataFrame) -> DataFrame:
    """Raw line text with its typed values and validity flag (lines are never dropped here)."""
    cols = parse_line_columns(F.col("value"))
    return line_text.select("line_id", "input_number", "received_ts", "value",
                            *[c.alias(n) for n, c in cols.items()])


def order_window_totals_from_text(parsed: DataFrame, size: str = "30 seconds", slide: str = "10 seconds",
                                  watermark: str = "0 seconds") -> DataFrame:
    """Quantity per order and sliding window on receipt time, from valid parsed lines.

    Lines that can't be parsed count for the time only. They are dropped by a
    flag of each group, since Spark would run a plain filter before the
    watermark, and their time would be lost.
    """
    return parsed.withWatermark("received_ts", watermark) \
        .groupBy(time_window("received_ts", size, slide).alias("window"), "order_id") \
        .agg(quantity_sum().alias("quantity"), F.max("valid").alias("has_valid")).where("has_valid") \
        .select(*window_bounds(), "order_id", "quantity")


def line_count_windows(line_text: DataFrame, size: str = "10 seconds", watermark: str = "0 seconds") -> DataFrame:
    """Lines per window of receipt time; with ascending receipt time a 0 s watermark is exact."""
    return line_text.withWatermark("received_ts", watermark) \
        .groupBy(time_window("received_ts", size).alias("window")) \
        .agg(F.count(F.lit(1)).alias("line_count")) \
        .select(*window_bounds(), "line_count")


def large_lines_stream(lines: DataFrame, threshold: int = 35) -> DataFrame:
    return large_lines(lines, threshold)


def order_totals_stream(lines: DataFrame) -> DataFrame:
    """Running quantity total per order for update mode: new total and the latest batch number.

    Batches arrive in ascending order, so the greatest batch number among an
    updated order's lines is the batch being processed.
    """
    totals = lines.groupBy("order_id").agg(quantity_sum().alias("s"), F.count("quantity").alias("c"),
                                           F.max("input_number").alias("input_number"))
    return totals.select("order_id", F.col("input_number").cast("int"),
                         F.when(F.col("c") > 0, F.col("s")).alias("quantity"))


def arrival_stamped(lines: DataFrame) -> DataFrame:
    """Every row stamped with the processing time of its micro-batch."""
    return lines.withColumn("arrival_ts", F.current_timestamp())

