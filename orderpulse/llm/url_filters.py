"""Filter captures by the URL list entries that were in force when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 127  # a host name has no more


def host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and final dot; null if there is none."""
    name = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.nullif(F.regexp_replace(F.lower(name), r"\.$", ""), F.lit(""))


def plain_url(url: Column) -> Column:
    """A URL for comparison: host and path, without scheme, user, port, fragment and final slash."""
    rest = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#\s]*)", 1)
    return F.concat(host(url), F.regexp_replace(rest, r"/$", ""))


def patterns(url: Column) -> Column:
    """Everything a list entry for this URL may name: the URL itself, its host, and each parent domain."""
    labels = F.split(host(url), r"\.")
    count = F.least(F.size(labels), F.lit(MAX_LABELS))
    domains = F.transform(F.sequence(F.lit(1), count), lambda i: F.concat(F.lit("domain:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    return F.when(host(url).isNotNull(), F.concat(F.array(F.concat(F.lit("url:"), plain_url(url))), domains))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (list_name, pattern, listed, changed_at) into the times at which each pattern is listed.

    ``listed`` is true where an entry adds the pattern and false where it
    removes it; of entries with the same time, removals count. Returns
    list_name, pattern, valid_from and valid_to (null: still listed), without
    overlaps. Entries with a null in any of the columns are left out.
    """
    events = (entries.select("list_name", "pattern", "listed", "changed_at").dropna()
              .groupBy("list_name", "pattern", "changed_at").agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    turns = events.withColumn("before", F.coalesce(F.lag("listed").over(history), F.lit(False))).where(F.col("listed") != F.col("before"))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed")
            .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str, url_col: str, time_col: str) -> DataFrame:
    """Every capture (id, url, fetched_at) with the lists it was on when fetched: lists (sorted names) and blocked.

    Entry patterns are ``domain:`` and a host name, which covers its
    subdomains too, or ``url:`` and a host with a path (see ``plain_url``).
    An entry is in force from its time on, and no longer at the time of its
    removal. Captures whose URL is null or has no host, or whose time is
    null, are on no list. Repeated captures are returned each.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    keyed = rows.where(F.col("fetched_at").isNotNull()).select("url", "fetched_at", F.explode(patterns(F.col("url"))).alias("pattern"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (keyed.join(validity_intervals(entries), "pattern").where(in_force)
            .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists")))
    found = rows.join(hits, ["url", "fetched_at"], "left")
    return found.select("id", "url", "fetched_at", F.coalesce("lists", F.expr("cast(array() as array<string>)")).alias("lists"),
                        F.col("lists").isNotNull().alias("blocked"))
