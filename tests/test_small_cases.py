"""Hand-made micro-batch cases: lateness, flushing, complete mode, window boundaries, changelog rows.

Rows are (second, quantity) for one product; each inner list is one delivery
batch. The inputs are made up for these tests.
"""

import datetime as dt

from orderpulse.operators.changelog import total_changelog
from orderpulse.schemas import ORDER_LINES
from orderpulse.sources import files
from orderpulse.streaming import jobs, sinks
from orderpulse.streaming.replay import new_feed, replay

EPOCH = dt.datetime(1970, 1, 1)


def _lines(spark, batches):
    rows = [(1, 1, 1.0, q, 0.0, b, EPOCH + dt.timedelta(seconds=s))
            for b, batch in enumerate(batches) for s, q in batch]
    return spark.createDataFrame(rows, ORDER_LINES)


def _windows(spark, scratch, batches, size, slide, watermark, mode):
    feed = new_feed(spark, scratch, "lines")
    files.write_line_csv_by_batch(_lines(spark, batches), feed.staging)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    result = jobs.product_window_totals_stream(files.stream_line_csv(spark, feed.source), size=size, slide=slide,
                                               watermark=watermark, sort=False)
    if mode == "append":
        replay(spark, [feed], lambda trigger: jobs.start(result, "append", ck, trigger, fmt="parquet", path=out))
        got = spark.read.parquet(out)
    else:
        replay(spark, [feed], lambda trigger: jobs.start(result, "complete", ck, trigger,
                                                         foreach_batch=sinks.snapshot_writer(out)))
        got = sinks.latest_snapshot(spark, out)
    return {int((r.window_start - EPOCH).total_seconds()): r.sum_quantity for r in got.collect()}


LATE = [[(1, 1), (100, 2)], [(2, 4)], [(3, 8)]]


def test_late_row_is_dropped_and_open_window_withheld(spark, scratch):
    assert _windows(spark, scratch, LATE, "10 seconds", None, "5 seconds", "append") == {0: 5}


def test_a_later_watermark_flushes_the_open_window(spark, scratch):
    batches = LATE + [[(1000, 0)]]
    assert _windows(spark, scratch, batches, "10 seconds", None, "5 seconds", "append") == {0: 5, 100: 2}


def test_complete_mode_ignores_the_watermark(spark, scratch):
    assert _windows(spark, scratch, LATE, "10 seconds", None, "5 seconds", "complete") == {0: 13, 100: 2}


def test_lateness_is_judged_per_window(spark, scratch):
    batches = [[(25, 1)], [(26, 2)], [(15, 4)], [(1000, 0)]]
    got = _windows(spark, scratch, batches, "20 seconds", "10 seconds", "0 seconds", "append")
    assert {k: v for k, v in got.items() if k < 1000} == {10: 7, 20: 3}


def test_row_on_a_window_boundary_starts_the_next_window(spark, scratch):
    got = _windows(spark, scratch, [[(10, 1), (9, 2)]], "10 seconds", None, "5 seconds", "complete")
    assert got == {0: 2, 10: 1}


def test_changelog_rows_for_one_key(spark):
    lines = _lines(spark, [[(1, 1), (100, 2)], [(2, 4)], [(3, 0)]])
    rows = [(r.input_number, r.op, r.quantity) for r in total_changelog(lines).orderBy("input_number", "op").collect()]
    assert rows == [(0, "+I", 3), (1, "+U", 7), (1, "-U", 3)]


def test_changelog_null_totals_and_sums_beyond_32_bits(spark):
    rows = [(7, 1, 1.0, None, 0.0, 0, EPOCH), (7, 1, 1.0, 2_000_000_000, 0.0, 1, EPOCH),
            (7, 1, 1.0, 2_000_000_000, 0.0, 2, EPOCH)]
    lines = spark.createDataFrame(rows, ORDER_LINES)
    got = [(r.input_number, r.op, r.quantity) for r in total_changelog(lines).orderBy("input_number", "op").collect()]
    assert got == [(0, "+I", None), (1, "+U", 2_000_000_000), (1, "-U", None),
                   (2, "+U", 4_000_000_000), (2, "-U", 2_000_000_000)]


def test_empty_batch_changes_nothing(spark, scratch):
    got = _windows(spark, scratch, [[(1, 1)], [], [(2, 2)]], "10 seconds", None, "5 seconds", "complete")
    assert got == {0: 3}
