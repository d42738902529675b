"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.session import shared_root


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: one row (id, component_id) per linked id other than the smallest of its group.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step
    only shrinks the set of links, and smallest neighbours are aggregated
    before the shuffle, so one id with very many links does no harm.
    """
    shared_root(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where(F.col("a") != F.col("b")).distinct().checkpoint())
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
                 .select("x.a", F.col("x.low").alias("b")).where(F.col("a") != F.col("b")).distinct().checkpoint())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
