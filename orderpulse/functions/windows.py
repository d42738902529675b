"""Epoch-aligned, half-open time windows ``[start, end)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.format import SECOND_FORMAT


def time_window(ts: str | Column, size: str, slide: str | None = None) -> Column:
    """Window struct for ``ts``; a sliding window gives one row per window containing ``ts``."""
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def window_bounds(window_col: str = "window") -> list[Column]:
    """Flatten a window struct into ``window_start`` and ``window_end``."""
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]


def expand_windows(df: DataFrame, ts: str, size: str, slide: str | None, columns: list[str]) -> DataFrame:
    """One row per (input row, window containing its time), with flattened bounds."""
    return df.select(*columns, time_window(ts, size, slide).alias("window")) \
        .select(*columns, *window_bounds())


def second_label(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text (session clock, UTC)."""
    return F.date_format(c, SECOND_FORMAT)
