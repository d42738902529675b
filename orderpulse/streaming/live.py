"""Long-running forms of the streaming jobs: watch folders, refresh on a processing-time trigger.

    python -m orderpulse.streaming.live product-totals --lines IN --output OUT --checkpoint CK
    python -m orderpulse.streaming.live country-totals --lines IN --orders IN2 --output OUT --checkpoint CK
    python -m orderpulse.streaming.live order-totals-text --text IN --output OUT --quarantine Q --checkpoint CK
    python -m orderpulse.streaming.live order-changelog --lines IN --table T --output OUT --checkpoint CK

Order-line folders receive headerless seven-field CSV files, order-header
folders receive files in the quoted header dialect. Outputs are Parquet: the
product totals as a complete snapshot per trigger under ``batch_id=<n>``,
the country totals as finalized windows appended once. Raw order-line text
files are totalled per order in 30 s windows every 10 s of arrival time and
written as ``order_id,quantity`` lines to text files of at most 10 KiB, a new
set per trigger (every 60 s), while unparsable lines go to a quarantine.
Per-order totals are published as a changelog (``+I``, then ``-U``/``+U``
pairs) per trigger, against a keyed table of current totals.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpulse.functions.format import TEXT_FILE_MAX_BYTES, total_line
from orderpulse.session import build_session
from orderpulse.sources import files
from orderpulse.streaming import jobs, sinks

# Snapshots and table versions that stay readable after newer ones replace them.
KEPT_BATCHES = 10


def start_product_totals(spark: SparkSession, lines_dir: str, output_dir: str, checkpoint_dir: str,
                         every: str = "10 seconds") -> StreamingQuery:
    """Quantity per product in 20 s windows every 10 s, re-emitted in full at each trigger."""
    result = jobs.product_window_totals_stream(files.stream_line_csv(spark, lines_dir))
    return jobs.start(result, "complete", checkpoint_dir, {"processingTime": every},
                      foreach_batch=sinks.snapshot_writer(output_dir, keep=KEPT_BATCHES))


def start_country_totals(spark: SparkSession, lines_dir: str, orders_dir: str, output_dir: str,
                         checkpoint_dir: str, every: str = "15 seconds") -> StreamingQuery:
    """Lines joined to headers as they arrive; quantity per country in 30 s windows every 15 s, appended once closed."""
    headers = jobs.headers_from_text_stream(files.stream_text_lines(spark, orders_dir))
    result = jobs.country_window_totals_stream(files.stream_line_csv(spark, lines_dir), headers)
    return jobs.start(result, "append", checkpoint_dir, {"processingTime": every}, fmt="parquet", path=output_dir)


def start_order_totals_text(spark: SparkSession, text_dir: str, output_dir: str, quarantine_dir: str,
                            checkpoint_dir: str, every: str = "60 seconds") -> tuple[StreamingQuery, StreamingQuery]:
    """Raw line text stamped on arrival, totalled per order and window, written as rolling text files."""
    raw = files.stream_text_lines(spark, text_dir).select(
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("int").alias("input_number"),
        F.current_timestamp().alias("received_ts"), "value")
    parsed = jobs.parsed_line_text_stream(raw)
    totals = jobs.order_window_totals_from_text(parsed) \
        .withColumn("line", total_line(F.col("order_id"), F.col("quantity")))
    main = jobs.start(totals, "append", f"{checkpoint_dir}/totals", {"processingTime": every},
                      foreach_batch=sinks.text_lines_writer(output_dir, max_file_bytes=TEXT_FILE_MAX_BYTES))
    rejected = parsed.where(~F.col("valid")).select("received_ts", "value")
    side = jobs.start(rejected, "append", f"{checkpoint_dir}/quarantine", {"processingTime": every},
                      fmt="parquet", path=quarantine_dir)
    return main, side


def start_order_changelog(spark: SparkSession, lines_dir: str, table_dir: str, output_dir: str,
                          checkpoint_dir: str, every: str = "10 seconds") -> StreamingQuery:
    """Per-order quantity totals kept current; every change published as changelog rows per trigger."""
    table = sinks.KeyedTable(spark, table_dir, "order_id", range_size=1 << 22, keep=KEPT_BATCHES)
    totals = jobs.order_totals_stream(files.stream_line_csv(spark, lines_dir))
    return jobs.start(totals, "update", checkpoint_dir, {"processingTime": every},
                      foreach_batch=sinks.running_totals_writer(table, output_dir, changelog=True))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["product-totals", "country-totals", "order-totals-text", "order-changelog"])
    parser.add_argument("--lines")
    parser.add_argument("--orders")
    parser.add_argument("--text")
    parser.add_argument("--quarantine")
    parser.add_argument("--table")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every")
    args = parser.parse_args(argv)
    needed = {"product-totals": ["lines"], "country-totals": ["lines", "orders"],
              "order-totals-text": ["text", "quarantine"], "order-changelog": ["lines", "table"]}[args.job]
    missing = [f"--{name}" for name in needed if not getattr(args, name)]
    if missing:
        parser.error(f"{args.job} needs {' and '.join(missing)}")
    spark = build_session(app_name=f"orderpulse-{args.job}")
    if args.job == "product-totals":
        query = start_product_totals(spark, args.lines, args.output, args.checkpoint, args.every or "10 seconds")
    elif args.job == "country-totals":
        query = start_country_totals(spark, args.lines, args.orders, args.output, args.checkpoint,
                                     args.every or "15 seconds")
    elif args.job == "order-changelog":
        query = start_order_changelog(spark, args.lines, args.table, args.output, args.checkpoint,
                                      args.every or "10 seconds")
    else:
        query, _ = start_order_totals_text(spark, args.text, args.output, args.quarantine, args.checkpoint,
                                           args.every or "60 seconds")
    query.awaitTermination()


if __name__ == "__main__":
    main()
