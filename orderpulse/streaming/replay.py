"""Replay staged delivery batches into watched folders, one micro-batch per batch.

Staging writes a whole table once, split by batch number into folders
(``staging/<folder_col>=<b>/``). Publishing batch b gathers the folders of
every feed in one for the batch (``assembly/b<b>/<feed>/``, one rename each,
however many files they hold) and then renames that folder into ``landing/``. A stream
reads its feed as ``landing/*/<feed>``, so all feeds' files of a batch
appear at once and land in the same micro-batch.

After each publish the query is started from its checkpoint with
``trigger(availableNow=True)`` and runs until drained, exactly as a restarted
production job would. Spark's extra no-data batches are switched off while
batches are fed, so each delivery batch is one micro-batch, as when a backlog
is read one batch per trigger: rows are judged late against the watermark of
the batch before the previous one. With ``flush`` the last batch may add the
no-data batch that closes what the final watermark allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderpulse.sources import fs

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
AVAILABLE_NOW = {"availableNow": True}


@dataclass
class Feed:
    """One input of a replay: staged batches and the name of its folder inside each published batch."""

    staging: str
    name: str
    root: str
    folder_col: str = "batch"

    @property
    def source(self) -> str:
        """Path a stream reads this feed from (a glob over published batches)."""
        return f"{self.root}/landing/*/{self.name}"


def new_feed(spark: SparkSession, root: str, name: str, folder_col: str = "batch") -> Feed:
    """A feed under replay folder ``root``; its landing folder exists before any stream starts."""
    fs.mkdirs(spark, f"{root}/landing")
    return Feed(f"{root}/staging/{name}", name, root, folder_col)


def staged_batches(spark: SparkSession, feed: Feed) -> list[int]:
    """Batch numbers present in a feed's staging folder, ascending."""
    out = []
    for name in fs.list_children(spark, feed.staging, dirs=True):
        key, _, value = name.partition("=")
        if key == feed.folder_col and value.lstrip("-").isdigit():
            out.append(int(value))
    return sorted(out)


def publish(spark: SparkSession, feeds: Sequence[Feed], batch: int) -> None:
    """Make batch ``batch`` of every feed visible at once."""
    root = feeds[0].root
    assembly = f"{root}/assembly/b{batch}"
    fs.mkdirs(spark, assembly)
    for feed in feeds:
        src = f"{feed.staging}/{feed.folder_col}={batch}"
        if fs.exists(spark, src):
            fs.move(spark, src, f"{assembly}/{feed.name}")
        else:
            fs.mkdirs(spark, f"{assembly}/{feed.name}")
    fs.move(spark, assembly, f"{root}/landing/b{batch}")


def _queries(started) -> list[StreamingQuery]:
    return list(started) if isinstance(started, (list, tuple)) else [started]


def _check(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_available(start: Callable[[dict], StreamingQuery | list[StreamingQuery]]) -> list[dict]:
    """Start the query (or queries) with an availableNow trigger, wait until drained, return progress."""
    progress = []
    for query in _queries(start(AVAILABLE_NOW)):
        query.awaitTermination()
        _check(query)
        progress.extend(query.recentProgress)
    return progress


def replay(spark: SparkSession, feeds: Sequence[Feed], start: Callable[[dict], StreamingQuery | list],
           batches: Sequence[int] | None = None, flush: bool = True, state_partitions: int | None = None) -> list[dict]:
    """Feed batches in ascending order, one micro-batch each; ``start(trigger)`` starts the job.

    ``state_partitions`` is how many partitions a new stream's state gets, one
    per core by default; its first checkpoint fixes the number. Returns the
    progress reports of every micro-batch run.
    """
    if batches is None:
        found = set()
        for feed in feeds:
            found.update(staged_batches(spark, feed))
        batches = sorted(found)
    if not batches:
        return []
    progress = []
    saved = spark.conf.get(NO_DATA_BATCHES, "true")
    saved_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    try:
        spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or spark.sparkContext.defaultParallelism))
        for i, b in enumerate(batches):
            last = i == len(batches) - 1
            spark.conf.set(NO_DATA_BATCHES, "true" if (last and flush) else "false")
            publish(spark, feeds, b)
            progress.extend(run_available(start))
    finally:
        spark.conf.set(NO_DATA_BATCHES, saved)
        spark.conf.set(SHUFFLE_PARTITIONS, saved_partitions)
    return progress


def replay_stateless(spark: SparkSession, feeds: Sequence[Feed], start: Callable[[dict], StreamingQuery | list],
                     batches: Sequence[int] | None = None) -> list[dict]:
    """``replay`` for a stream without state of its own: what it runs on each batch keeps the session's shuffle partitions."""
    return replay(spark, feeds, start, batches, state_partitions=int(spark.conf.get(SHUFFLE_PARTITIONS)))
