"""Rounds of inserted and deleted order lines applied to a bag of lines.

The table is a bag: a line is identified by its five values (null equals
null) and may occur several times. Within a round all inserts apply first,
then each delete removes one matching line if one exists. Per distinct line
that makes the count after round r ``max(0, count + inserts_r - deletes_r)``;
the clamp is why rounds fold in order, one key at a time.

The fold runs as a Spark higher-order function over each key's short list of
per-round steps (at most one step per round after pre-aggregation), so a key
with many copies costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.schemas import LINE_VALUES

ORDERS_PER_RANGE = 1 << 20
STEP_TYPE = "struct<round_no:int,ins:bigint,dels:bigint>"


def distinct_changes(changes: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """One row per change_id (redeliveries are exact copies); drop ids already applied."""
    unique = changes.dropDuplicates(["change_id"])
    if applied is not None:
        unique = unique.join(applied.select("change_id"), "change_id", "left_anti")
    return unique


def line_counts(lines: DataFrame, name: str = "copies") -> DataFrame:
    """Multiplicity of each distinct line (grouping treats null as a value)."""
    return lines.groupBy(*LINE_VALUES).agg(F.count(F.lit(1)).alias(name))


def round_steps(changes: DataFrame) -> DataFrame:
    """Inserts and deletes per (line, round)."""
    return changes.groupBy(*LINE_VALUES, "round_no").agg(
        F.sum(F.when(F.col("op") == "insert", 1).otherwise(0)).cast("bigint").alias("ins"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).cast("bigint").alias("dels"))


def _fold(start: Column, steps: Column) -> Column:
    """The count after folding ``steps`` from ``start``, round by round."""
    return F.aggregate(F.array_sort(steps), start.cast("bigint"),
                       lambda count, x: F.greatest(F.lit(0).cast("bigint"), count + x["ins"] - x["dels"]))


def apply_rounds(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """The bag after every round, as (five values, copies) with copies >= 1."""
    base = counts.select(*LINE_VALUES, F.col("copies").cast("bigint").alias("n"),
                         F.lit(None).cast(STEP_TYPE).alias("step"))
    steps = round_steps(changes).select(*LINE_VALUES, F.lit(0).cast("bigint").alias("n"),
                                        F.struct("round_no", "ins", "dels").cast(STEP_TYPE).alias("step"))
    folded = base.unionByName(steps).groupBy(*LINE_VALUES).agg(
        F.sum("n").alias("n"), F.collect_list("step").alias("steps"))
    return folded.select(*LINE_VALUES, _fold(F.col("n"), F.col("steps")).alias("copies")) \
        .where(F.col("copies") > 0)


def order_range(order_id: Column) -> Column:
    """The range of order ids a line is stored under; lines without one have a range of their own."""
    return F.coalesce(F.floor(order_id / ORDERS_PER_RANGE), F.lit(-1)).cast("bigint")


def round_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Net change in copies per line that one round of ``changes`` makes, as (five values, copies).

    ``stored`` holds the copies so far; a line's rows add up. Only lines named
    by a change are looked up. If ``stored`` is kept by ``order_range``, ranges
    that no change touches need not be read.
    """
    steps = changes.groupBy(*LINE_VALUES).agg(
        F.sum(F.when(F.col("op") == "insert", 1).otherwise(0)).cast("bigint").alias("ins"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).cast("bigint").alias("dels"))
    touched = steps.select(order_range(F.col("order_id")).alias("_t_range"), *[F.col(k).alias(f"_t_{k}") for k in LINE_VALUES])
    place = F.col("order_range") if "order_range" in stored.columns else order_range(F.col("order_id"))
    same = [place == F.col("_t_range")] + [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in LINE_VALUES]
    none = F.lit(0).cast("bigint")
    found = stored.join(touched, same, "left_semi").select(*LINE_VALUES, "copies", none.alias("ins"), none.alias("dels"))
    counted = found.unionByName(steps.withColumn("copies", none)).groupBy(*LINE_VALUES).agg(*[F.sum(c).alias(c) for c in ("copies", "ins", "dels")])
    change = F.greatest(none, F.col("copies") + F.col("ins") - F.col("dels")) - F.col("copies")
    return counted.select(*LINE_VALUES, change.alias("copies")).where(F.col("copies") != 0)
