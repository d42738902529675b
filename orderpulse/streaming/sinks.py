"""Stream sinks that stay correct across retries and restarts.

``foreachBatch`` writers key their output by batch id and overwrite that
folder, so a batch replayed after a failure replaces its earlier output
instead of adding to it. File sinks (``format("parquet"/"csv"/"text")``) are
exactly-once through their own metadata log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.format import lines_per_file
from orderpulse.operators.ranking import top_k
from orderpulse.sources import fs


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}"


def snapshot_writer(out_dir: str, fmt: str = "parquet", options: dict | None = None,
                    transform: Callable[[DataFrame, int], DataFrame] | None = None, keep: int | None = None):
    """``foreachBatch`` function writing each batch's rows to ``out_dir/batch_id=<id>``.

    With ``keep``, a snapshot that this writer wrote is removed once ``keep``
    later ones are complete; earlier runs' snapshots stay.
    """
    written: list[int] = []

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df, batch_id) if transform else df
        out.write.mode("overwrite").options(**(options or {})).format(fmt).save(batch_folder(out_dir, batch_id))
        if keep is not None and batch_id not in written:
            written.append(batch_id)
            while len(written) > keep + 1:
                fs.remove(df.sparkSession, batch_folder(out_dir, written.pop(0)))

    return write


def written_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch ids whose output folder was written completely."""
    ids = []
    for name in fs.list_children(spark, out_dir, dirs=True):
        key, _, value = name.partition("=")
        if key == "batch_id" and value.isdigit() and fs.exists(spark, f"{out_dir}/{name}/_SUCCESS"):
            ids.append(int(value))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, out_dir: str, fmt: str = "parquet", schema=None,
                    options: dict | None = None, before: int | None = None) -> DataFrame:
    """The output of the most recent completely written batch, or of the last one before batch ``before``."""
    ids = [b for b in written_batches(spark, out_dir) if before is None or b < before]
    if not ids:
        raise RuntimeError(f"no completed batch output under {out_dir}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(batch_folder(out_dir, ids[-1]))


def tag_with_batch(df: DataFrame, batch_id: int, name: str = "batch_id") -> DataFrame:
    return df.withColumn(name, F.lit(batch_id).cast("bigint"))


class KeyedTable:
    """A table keyed by an integer column, stored by key range, where each batch adds new versions of the ranges it touches.

    Batch ``b`` writes its ranges to ``batch_id=<b>/key_range=<r>``, and they
    count once that write is complete; of each range the newest complete
    version is current. Which versions those are is read from the folder
    names, so a batch opens only the current versions of its own ranges. It
    starts from the versions of earlier batches only, so repeating a batch,
    or retrying one that stopped at any point, gives what one clean run would.
    Order ids grow over time, so new deliveries touch few ranges.

    With ``keep``, a version that this object wrote is removed once it has been
    out of date for ``keep`` batches: until then, readers that found it
    can finish, and the latest batches can be retried.

    A key may have many rows if they are written with ``replace``; ``spread``
    then names columns by which a key's rows are dealt over several files.
    """

    NO_KEY = "key_range=__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null

    def __init__(self, spark: SparkSession, path: str, key: str = "order_id", range_size: int = 1 << 20, keep: int | None = None,
                 spread: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.range_size = range_size
        self.keep = keep
        self.spread = spread
        self._written: set[tuple[int, str]] = set()

    def _range(self) -> F.Column:
        return F.floor(F.col(self.key) / F.lit(self.range_size)).cast("bigint").alias("key_range")

    def _versions(self, before: int | None = None) -> dict[str, list[int]]:
        """The complete versions of each range folder, oldest first, of batches before ``before`` if given."""
        versions: dict[str, list[int]] = {}
        for batch in written_batches(self.spark, self.path):
            if before is None or batch < before:
                for folder in fs.list_children(self.spark, batch_folder(self.path, batch), dirs=True):
                    versions.setdefault(folder, []).append(batch)
        return versions

    def _read(self, versions: dict[str, list[int]]) -> DataFrame | None:
        paths = [f"{batch_folder(self.path, batches[-1])}/{folder}" for folder, batches in sorted(versions.items())]
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows.where("not emptied").drop("emptied")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current rows, or those before batch ``before``; None if no range had been written."""
        return self._read(self._versions(before))

    def touched(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame | None:
        """Rows in the key ranges that ``rows`` touch, as they stood before batch ``batch_id``; None if there are none."""
        versions = self._versions(batch_id)
        if not versions:
            return None
        names = {self.NO_KEY if r[0] is None else f"key_range={r[0]}" for r in rows.select(self._range()).distinct().collect()}
        return self._read({name: versions[name] for name in names & versions.keys()})

    def upsert(self, rows: DataFrame, batch_id: int, merge=None, previous: DataFrame | None = None) -> None:
        """Merge ``rows`` into the table; by default a row replaces the current row of its key.

        ``previous`` may pass in the touched rows already read for ``rows``.
        """
        if previous is None:
            previous = self.touched(rows, batch_id)
        if previous is None:
            merged = rows
        elif merge is not None:
            merged = merge(previous, rows)
        else:
            merged = previous.join(rows.select(self.key), self.key, "left_anti").unionByName(rows)
        self.replace(merged, batch_id)

    def replace(self, rows: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Write ``rows`` as the new versions of their key ranges.

        ``touched`` may name keys whose ranges are to be replaced even if no row is left in them.
        """
        out = rows.withColumn("emptied", F.lit(False)).withColumn("key_range", self._range())
        if touched is not None:
            marks = touched.select(self._range()).distinct().withColumn("emptied", F.lit(True))
            out = out.unionByName(marks, allowMissingColumns=True)
        folder = batch_folder(self.path, batch_id)
        out.repartitionByRange("key_range", self.key, *self.spread).write.mode("overwrite").partitionBy("key_range").parquet(folder)
        if self.keep is not None:
            self._written |= {(batch_id, name) for name in fs.list_children(self.spark, folder, dirs=True)}
            self._clean(batch_id)

    def _clean(self, batch_id: int) -> None:
        """Remove own versions that a version at least ``keep`` batches old has replaced."""
        for folder, batches in self._versions(batch_id - self.keep + 1).items():
            for batch in batches[:-1]:
                if (batch, folder) in self._written:
                    fs.remove(self.spark, f"{batch_folder(self.path, batch)}/{folder}")
                    self._written.discard((batch, folder))


def merged_top_writer(out_dir: str, order: list[F.Column], k: int, group: Callable[[DataFrame], DataFrame], schema: str,
                      options: dict | None = None):
    """``foreachBatch`` function keeping the first ``k`` groups over all batches, as CSV per batch.

    A batch's groups must be complete in it. Then only its own first ``k`` can
    still join the stored ones, so no total is kept after its batch.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        found, stored = group(df), written_batches(df.sparkSession, out_dir)
        if any(b < batch_id for b in stored):
            earlier = latest_snapshot(df.sparkSession, out_dir, "csv", schema, options, before=batch_id)
            found = found.unionByName(earlier.select(found.columns))
        top_k(found, order, k).select(*[part.split()[0] for part in schema.split(", ")]).coalesce(1) \
            .write.mode("overwrite").options(**(options or {})).csv(batch_folder(out_dir, batch_id))

    return write


def window_totals_writer(parts_dir: str, refreshed_dir: str, keys: list[str], totals: Callable[[DataFrame], DataFrame]):
    """``foreachBatch`` function for totals per ``keys``, one of which is a window that stays open over several batches.

    Each batch's own totals (``sum_quantity``) go to ``parts_dir``, and the
    refreshed totals of the windows it touched to ``refreshed_dir``, from the
    parts alone; rows of earlier batches aren't read again. ``merged_totals``
    of all parts gives every window.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        totals(df).write.mode("overwrite").parquet(batch_folder(parts_dir, batch_id))
        part = spark.read.parquet(batch_folder(parts_dir, batch_id))
        found = part
        earlier = [batch_folder(parts_dir, b) for b in written_batches(spark, parts_dir) if b < batch_id]
        if earlier:
            found = found.unionByName(spark.read.parquet(*earlier).join(part.select("window_start").distinct(), "window_start", "left_semi"))
        merged_totals(found, keys).write.mode("overwrite").parquet(batch_folder(refreshed_dir, batch_id))

    return write


def merged_totals(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("sum_quantity").alias("sum_quantity"))


def text_lines_writer(lines_dir: str, rows_dir: str | None = None, line_col: str = "line",
                      max_file_bytes: int | None = None):
    """``foreachBatch`` function writing each batch's ``line_col`` as UTF-8 text files.

    Files go to ``lines_dir/batch_id=<id>`` (a new set per micro-batch), and the full rows to
    ``rows_dir/batch_id=<id>`` as Parquet when given. Both are keyed by batch
    id, so a replayed batch replaces its earlier files.

    With ``max_file_bytes``, a file gets as many lines as fit if all are as
    long as the batch's longest. Small files are many, so each task moves its
    own into place, not the driver one by one.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        lines = df.select(F.col(line_col).alias("value"))
        writer = lines.write.mode("overwrite")
        if max_file_bytes:
            longest = lines.agg(F.max(F.octet_length("value"))).first()[0] or 0
            writer = writer.option("maxRecordsPerFile", lines_per_file(max_file_bytes, longest + 1)) \
                .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        writer.text(batch_folder(lines_dir, batch_id))
        if rows_dir:
            df.write.mode("overwrite").parquet(batch_folder(rows_dir, batch_id))
        df.unpersist()

    return write


def running_totals_writer(table: "KeyedTable", out_dir: str, changelog: bool = False):
    """``foreachBatch`` function for an update-mode running total per key.

    Each batch holds the keys updated in it, with columns ``order_id``,
    ``input_number`` and ``quantity`` (the new total). The previous totals of
    those keys are read from ``table``; keys whose total is new or changed
    (null differs from a number) are written to ``out_dir/batch_id=<id>``,
    either as upserts or, with ``changelog``, as ``+I`` for a new key and a
    ``-U``/``+U`` pair for a changed one. The keyed table is then upserted.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        new = df.select("order_id", "input_number", "quantity")
        previous = table.touched(new, batch_id)
        if previous is None:
            joined = new.select("*", F.lit(None).cast("bigint").alias("_prev"), F.lit(False).alias("_known"))
        else:
            known = previous.select("order_id", F.col("quantity").alias("_prev"), F.lit(True).alias("_known"))
            joined = new.join(known, "order_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
        changed = joined.where(~F.col("_known") | ~F.col("quantity").eqNullSafe(F.col("_prev")))
        if changelog:
            rows = F.when(~F.col("_known"), F.array(F.struct(F.lit("+I").alias("op"), F.col("quantity"))))\
                .otherwise(F.array(F.struct(F.lit("-U").alias("op"), F.col("_prev").alias("quantity")),
                                   F.struct(F.lit("+U").alias("op"), F.col("quantity"))))
            out = changed.select("order_id", "input_number", F.inline(rows))
        else:
            out = changed.select("order_id", "input_number", "quantity")
        out.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))
        table.upsert(new, batch_id, previous=previous)
        df.unpersist()

    return write
