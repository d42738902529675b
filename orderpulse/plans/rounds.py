"""Table changes and maintained results: change rounds, views, changelogs, upserts, appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.operators import changes as ch
from orderpulse.operators import views
from orderpulse.operators.headers import latest_by_key
from orderpulse.schemas import LINE_VALUES, ORDER_LINES, RECORD_COLUMNS
from orderpulse.session import run_folder, utc_job
from orderpulse.sources import files, fs, tables
from orderpulse.streaming import jobs, order_views, sinks
from orderpulse.streaming.replay import replay

LARGE_QUANTITY = 35
# Order ids per folder of the keyed tables, chosen so that a folder holds tens of
# megabytes: header rows run to hundreds of bytes, total rows to about twenty.
HEADER_RANGE = 1 << 16
TOTALS_RANGE = 1 << 22
PRODUCTS_PER_RANGE = 1 << 6
PLANNED_ROUNDS = 5


def _round_numbers(changes: DataFrame) -> list[int]:
    """All planned rounds, and later ones that have changes; a round without changes repeats the view before it."""
    last = changes.agg(F.max("round_no")).first()[0]
    return list(range(1, max(PLANNED_ROUNDS, last or 0) + 1))


@utc_job
def line_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """All change rounds applied to the order-lines bag, written as a new snapshot.

    The applied change ids are recorded beside the snapshot, and applying the
    change table again against that record changes nothing.
    """
    run = run_folder(spark, "line_change_apply")
    raw = tables.line_changes(spark, data_dir)
    pending = ch.distinct_changes(raw)
    counts = ch.line_counts(tables.order_lines(spark, data_dir))
    after = ch.apply_rounds(counts, pending)
    after.write.parquet(f"{run}/order_lines_snapshot")
    pending.select("change_id", "round_no").write.parquet(f"{run}/applied_changes")
    return spark.read.parquet(f"{run}/order_lines_snapshot").select(*LINE_VALUES, "copies")


COUNTS = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_LINES.fields if f.name in LINE_VALUES),
                    "copies bigint", "round_no int", "order_range bigint"])


class RefreshedView:
    """A view of the order lines in folder ``root``, kept current by rounds of changes.

    Beside the view lie the counts of the distinct lines, by round and range
    of order ids: those of the base as round 0, then what each round added or
    removed. A round reads the counts in the ranges it names, and the view
    before it. It replaces only its own output, so it can be retried, and
    applied in a later run than the rounds before.
    """

    def __init__(self, spark: SparkSession, root: str, refresh):
        self.spark, self.root, self.refresh = spark, root, refresh

    def _counts(self) -> DataFrame:
        return self.spark.read.schema(COUNTS).parquet(f"{self.root}/line_counts")

    def _store_counts(self, counts: DataFrame, round_no: int) -> None:
        counts.withColumn("order_range", ch.order_range(F.col("order_id"))).repartitionByRange("order_range", "order_id") \
            .write.mode("overwrite").partitionBy("order_range").parquet(f"{self.root}/line_counts/round_no={round_no}")

    def _count_round(self, changes: DataFrame, round_no: int) -> DataFrame:
        """Store and return what a round adds to and takes from the counts of the lines it names."""
        ranges = [r[0] for r in changes.select(ch.order_range(F.col("order_id"))).distinct().collect()]
        earlier = self._counts().where((F.col("round_no") < round_no) & F.col("order_range").isin(ranges))
        self._store_counts(ch.round_deltas(earlier, ch.distinct_changes(changes)), round_no)
        return self._counts().where(F.col("round_no") == round_no)

    def create(self, lines: DataFrame, initial) -> None:
        """Count the lines and store the view as it stands before any change."""
        self._store_counts(ch.line_counts(lines), 0)
        initial(self._counts().where("round_no = 0")).write.mode("overwrite").parquet(f"{self.root}/view/round_no=0")

    def apply(self, changes: DataFrame, round_no: int) -> None:
        """Apply the changes of one round; all rounds before it must have been applied."""
        deltas = self._count_round(changes, round_no)
        before = self.spark.read.parquet(f"{self.root}/view/round_no={round_no - 1}")
        self.refresh(before, deltas).write.mode("overwrite").parquet(f"{self.root}/view/round_no={round_no}")

    def read(self) -> DataFrame:
        """The views after every round, with their ``round_no``."""
        return self.spark.read.parquet(f"{self.root}/view").where("round_no > 0")


class RefreshedSelection(RefreshedView):
    """The lines that satisfy ``predicate``, kept current by ranges of order ids.

    A round reads and replaces only the ranges in which the selection changes;
    the views before and after it share all others.
    """

    def __init__(self, spark: SparkSession, root: str, predicate, range_size: int = ch.ORDERS_PER_RANGE):
        super().__init__(spark, root, None)
        self.predicate = predicate
        self.table = sinks.KeyedTable(spark, f"{root}/view", range_size=range_size)

    def create(self, lines: DataFrame) -> None:
        """Count the lines and store the selection before any change."""
        self._store_counts(ch.line_counts(lines), 0)
        self.table.replace(views.selection_state(self._counts().where("round_no = 0"), self.predicate), 0)

    def apply(self, changes: DataFrame, round_no: int) -> None:
        change = views.selection_state(self._count_round(changes, round_no), self.predicate)
        before = self.table.touched(change, round_no)
        after = views.refresh_selection(change.limit(0) if before is None else before, change, self.predicate)
        self.table.replace(after, round_no, touched=change)

    def read(self) -> DataFrame:
        out = self._counts().where("false").select("round_no", *LINE_VALUES, "copies")
        for round_no in sinks.written_batches(self.spark, self.table.path)[1:]:
            view = self.table.read(before=round_no + 1)
            if view is not None:
                out = out.unionByName(view.withColumn("round_no", F.lit(round_no)))
        return out


class RefreshedPriceRanges(RefreshedView):
    """Each product's lowest and highest price and number of orders, kept current by rounds of changes.

    The copies of each (product, order, price) are kept by ranges of products.
    A round recomputes the products that it changes, from their own rows, so a
    range can also shrink when the line that set it goes.
    """

    def __init__(self, spark: SparkSession, root: str, range_size: int = PRODUCTS_PER_RANGE):
        super().__init__(spark, root, None)
        self.prices = sinks.KeyedTable(spark, f"{root}/prices", "product_id", range_size, spread=("order_id",))

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("product_id", "order_id", "unit_price").agg(F.sum("copies").alias("copies")).where("copies > 0")

    def _store_view(self, prices: DataFrame, round_no: int, unchanged: DataFrame | None = None) -> None:
        view = prices.groupBy("product_id").agg(F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
                                                F.countDistinct("order_id").alias("order_count"))
        view = view if unchanged is None else view.unionByName(unchanged)
        view.write.mode("overwrite").parquet(f"{self.root}/view/round_no={round_no}")

    def create(self, lines: DataFrame) -> None:
        """Count the lines and store the ranges before any change."""
        self._store_counts(ch.line_counts(lines), 0)
        self.prices.replace(self._summed(self._counts().where("round_no = 0")), 0)
        self._store_view(self.prices.read(), 0)

    def apply(self, changes: DataFrame, round_no: int) -> None:
        change = self._count_round(changes, round_no).select("product_id", "order_id", "unit_price", "copies")
        named = change.select(F.col("product_id").alias("named")).distinct()
        stored = self.prices.touched(change, round_no)
        after = self._summed(change if stored is None else stored.unionByName(change))
        self.prices.replace(after, round_no, touched=change)
        is_named = F.col("product_id").eqNullSafe(F.col("named"))
        now = self.prices.touched(change, round_no + 1)
        before = self.spark.read.parquet(f"{self.root}/view/round_no={round_no - 1}")
        self._store_view((after if now is None else now).join(named, is_named, "left_semi"), round_no, before.join(named, is_named, "left_anti"))


def _apply_rounds(view: RefreshedView, changes: DataFrame) -> DataFrame:
    for r in _round_numbers(changes):
        view.apply(changes.where(F.col("round_no") == r), r)
    return view.read()


@utc_job
def product_count_view_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product line count and quantity kept current through change rounds without rescanning the lines."""
    view = RefreshedView(spark, run_folder(spark, "product_count_view_rounds"), views.refresh_aggregate)
    view.create(tables.order_lines(spark, data_dir), views.aggregate_state)
    return views.aggregate_output(_apply_rounds(view, tables.line_changes(spark, data_dir)), "round_no")


@utc_job
def large_line_view_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quantity-over-35 selection view kept current through change rounds."""
    view = RefreshedSelection(spark, run_folder(spark, "large_line_view_rounds"), F.col("quantity") > LARGE_QUANTITY)
    view.create(tables.order_lines(spark, data_dir))
    return _apply_rounds(view, tables.line_changes(spark, data_dir))


@utc_job
def product_price_range_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price range and number of orders after every change round, deleted lines included."""
    view = RefreshedPriceRanges(spark, run_folder(spark, "product_price_range_rounds"))
    view.create(tables.order_lines(spark, data_dir))
    found = _apply_rounds(view, tables.line_changes(spark, data_dir))
    return found.select("round_no", "product_id", "min_price", "max_price", "order_count")


CHANGELOG_SOURCE = "order_lines_files"
CHANGELOG_TABLE = "order_totals_changelog"
CHANGELOG = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("input_number", T.IntegerType()),
                          T.StructField("op", T.StringType()), T.StructField("quantity", T.LongType())])


@utc_job
def order_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order totals over ascending batches, written batch by batch to a result table as a changelog.

    The lines are declared as a catalog table over their CSV files and read
    as a stream. The changelog (``+I``, then ``-U``/``+U`` pairs) goes into
    the files of a declared table.
    """
    from orderpulse.plans.streams import stage_lines_csv

    run = run_folder(spark, "order_totals_changelog")
    feed = stage_lines_csv(spark, data_dir, run)
    below = {"recursiveFileLookup": "true"}
    files.declare_file_table(spark, CHANGELOG_SOURCE, ORDER_LINES, f"{run}/landing", "csv", {**files.CSV_OPTIONS, **below})
    files.declare_file_table(spark, CHANGELOG_TABLE, CHANGELOG, f"{run}/changelog", "parquet", below)
    totals = jobs.order_totals_stream(spark.readStream.table(CHANGELOG_SOURCE))
    table = sinks.KeyedTable(spark, f"{run}/totals", "order_id", range_size=TOTALS_RANGE)
    write = sinks.running_totals_writer(table, f"{run}/changelog", changelog=True)
    replay(spark, [feed], lambda trigger: jobs.start(totals, "update", f"{run}/checkpoint", trigger, foreach_batch=write))
    spark.catalog.refreshTable(CHANGELOG_TABLE)
    return spark.table(CHANGELOG_TABLE)


@utc_job
def order_totals_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order totals in update mode; after each batch only changed totals, upserted into a keyed table."""
    from orderpulse.plans.streams import line_stream, stage_lines_csv

    run = run_folder(spark, "order_totals_upserts")
    feed = stage_lines_csv(spark, data_dir, run)
    table = sinks.KeyedTable(spark, f"{run}/totals", "order_id", range_size=TOTALS_RANGE)
    changes_dir = f"{run}/changes"
    totals = jobs.order_totals_stream(line_stream(spark, feed))
    upsert = sinks.running_totals_writer(table, changes_dir)
    replay(spark, [feed], lambda trigger: jobs.start(totals, "update", f"{run}/checkpoint", trigger,
                                                     foreach_batch=upsert))
    return spark.read.parquet(changes_dir).select("order_id", "input_number", "quantity")


def _split_by_batch(table: DataFrame, path: str) -> set[int]:
    """Store ``table`` with one folder per delivery batch, so that each batch can be read alone; returns the batch numbers."""
    table.withColumn("batch", F.col("input_number")).write.partitionBy("batch").parquet(path)
    return {int(n.split("=", 1)[1]) for n in fs.list_children(table.sparkSession, path, dirs=True) if n.startswith("batch=")}


def _batch_view(spark: SparkSession, data_dir: str, job: str, grouped, names: list[str]) -> DataFrame:
    """The order view ``grouped`` after each delivery batch of the tables ``names``, lines first."""
    run = run_folder(spark, job)
    deliveries = [tables.read_table(spark, data_dir, name) for name in names]
    batches = [_split_by_batch(t, f"{run}/{name}") for t, name in zip(deliveries, names)]
    view = order_views.OrderView(spark, f"{run}/state", grouped)
    for b in sorted(set().union(*batches)):
        delivered = [spark.read.schema(t.schema).parquet(f"{run}/{name}/batch={b}") if b in held else t.limit(0)
                     for t, name, held in zip(deliveries, names, batches)]
        view.apply(order_views.order_changes(*delivered), b)
    return view.read()


@utc_job
def country_total_view_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and quantity per ship country after every batch; a late or revised header moves its order's earlier lines."""
    found = _batch_view(spark, data_dir, "country_total_view", order_views.by_country, ["order_lines", "order_records"])
    return found.select("input_number", "ship_country", "line_count",
                        F.when(F.col("quantity_count") > 0, F.col("quantity_sum")).alias("sum_quantity"))


@utc_job
def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have each total quantity, after every batch."""
    found = _batch_view(spark, data_dir, "order_size_distribution", order_views.by_size, ["order_lines"])
    return found.select("input_number", "quantity", "order_count")


@utc_job
def order_header_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header deliveries merged batch by batch into a keyed orders table, one current row per order."""
    run = run_folder(spark, "order_header_latest")
    # Deliveries are split by batch in one pass, so each upsert reads only its own batch.
    staged = f"{run}/deliveries"
    batches = sorted(_split_by_batch(tables.order_records(spark, data_dir), staged))
    table = sinks.KeyedTable(spark, f"{run}/orders", "order_id", range_size=HEADER_RANGE)

    def merge(previous: DataFrame, rows: DataFrame) -> DataFrame:
        return latest_by_key(previous.unionByName(rows))

    for b in batches:
        delivery = spark.read.parquet(f"{staged}/batch={b}").select(*RECORD_COLUMNS)
        table.upsert(latest_by_key(delivery), b, merge)
    return table.read().select(*RECORD_COLUMNS)


# Header values given to appended orders; the shipping address stays empty.
APPENDED_HEADER = {"customer_id": "ERNSH", "employee_id": 1, "order_date": "1996-07-04", "required_date": "1996-08-01",
                   "shipped_date": "1996-07-16", "ship_via": 1, "freight": 140.51}
APPENDED_LINE = {"product_id": 11, "unit_price": 14.0, "discount": 0.0}


def append_order_rounds(spark: SparkSession, orders: DataFrame, lines: DataFrame, orders_out: str, lines_out: str,
                        rounds: int = 5, per_round: int = 100) -> tuple[DataFrame, int, int]:
    """Append ``per_round * i`` new orders in round ``i``, each with one line, ids after the current maximum.

    Both tables are first copied to their output folders, and grow there by
    whole rows whose ``input_number`` is the round. Returns the appended lines,
    and the highest order id in the orders table before and after.
    """
    orders.write.parquet(orders_out)
    lines.write.parquet(lines_out)
    highest = lambda: spark.read.parquet(orders_out).agg(F.coalesce(F.max("order_id"), F.lit(0))).first()[0]
    before = highest()
    first, added = before + 1, lines.limit(0)
    for i in range(1, rounds):
        new = spark.range(first, first + per_round * i).select(
            F.col("id").alias("order_id"), F.lit(i).alias("input_number"), F.current_timestamp().alias("entry_ts"),
            (F.lit(45) + F.col("id") % 10).alias("quantity"), *[F.lit(v).alias(k) for k, v in {**APPENDED_HEADER, **APPENDED_LINE}.items()])
        headers, new_lines = (new.select(*[(F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                           for f in table.schema.fields]) for table in (orders, lines))
        headers.write.mode("append").parquet(orders_out)
        new_lines.write.mode("append").parquet(lines_out)
        added = added.union(new_lines)
        first += per_round * i
    return added, before, highest()


@utc_job
def order_append_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of 0, 100, 200, 300 and 400 new orders, one line each, numbered after the highest id."""
    run = run_folder(spark, "order_append_rounds")
    orders = tables.order_records(spark, data_dir)
    added, _, _ = append_order_rounds(spark, orders, tables.order_lines(spark, data_dir), f"{run}/orders", f"{run}/order_lines")
    return added.select("order_id", F.col("input_number").alias("round_no"), "product_id", "unit_price", "quantity", "discount")


# --- SQL statements of the results -------------------------------------------------------------------
# Change rounds folded per distinct line: count after round r is
# greatest(0, count after r-1 + inserts in r - deletes in r), for rounds 1..5.

ROUNDS = [1, 2, 3, 4, 5]
_KEY = ", ".join(LINE_VALUES)
_NULL_SAFE = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in LINE_VALUES)


def _folded_counts_sql() -> str:
    steps = ",\n  ".join(
        f"sum(CASE WHEN round_no = {r} AND op = 'insert' THEN 1 ELSE 0 END) AS i{r}, "
        f"sum(CASE WHEN round_no = {r} AND op = 'delete' THEN 1 ELSE 0 END) AS d{r}" for r in ROUNDS)
    chain = "c0"
    cols = []
    for r in ROUNDS:
        chain = f"greatest(0, {chain} + coalesce(i{r}, 0) - coalesce(d{r}, 0))"
        cols.append(f"{chain} AS c{r}")
    return f"""
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
base AS (SELECT {_KEY}, count(*) AS c0 FROM order_lines GROUP BY ALL),
st AS (SELECT {_KEY}, {steps} FROM ch GROUP BY ALL),
keys AS (SELECT {_KEY} FROM base UNION SELECT {_KEY} FROM st),
j AS (SELECT k.*, coalesce(b.c0, 0) AS c0, {', '.join(f's.i{r}, s.d{r}' for r in ROUNDS)}
      FROM keys k
      LEFT JOIN base b ON {' AND '.join(f'k.{c} IS NOT DISTINCT FROM b.{c}' for c in LINE_VALUES)}
      LEFT JOIN st s ON {' AND '.join(f'k.{c} IS NOT DISTINCT FROM s.{c}' for c in LINE_VALUES)}),
f AS (SELECT {_KEY}, {', '.join(cols)} FROM j),
u AS (SELECT {_KEY}, r AS round_no, CASE r {' '.join(f'WHEN {x} THEN c{x}' for x in ROUNDS)} END AS copies
      FROM f, (SELECT unnest({ROUNDS}) AS r))
"""


LINE_CHANGE_APPLY_SQL = _folded_counts_sql() + f"""
SELECT {_KEY}, CAST(copies AS BIGINT) AS copies FROM u WHERE round_no = {ROUNDS[-1]} AND copies > 0
"""
PRODUCT_COUNT_VIEW_ROUNDS_SQL = _folded_counts_sql() + """
SELECT CAST(round_no AS INTEGER) AS round_no, product_id, CAST(sum(copies) AS BIGINT) AS line_count,
       CAST(sum(CAST(quantity AS BIGINT) * copies) AS BIGINT) AS sum_quantity
FROM u WHERE copies > 0 GROUP BY round_no, product_id
"""
LARGE_LINE_VIEW_ROUNDS_SQL = _folded_counts_sql() + f"""
SELECT CAST(round_no AS INTEGER) AS round_no, {_KEY}, CAST(copies AS BIGINT) AS copies
FROM u WHERE copies > 0 AND quantity > 35
"""
PRODUCT_PRICE_RANGE_ROUNDS_SQL = _folded_counts_sql() + """
SELECT CAST(round_no AS INTEGER) AS round_no, product_id, min(unit_price) AS min_price, max(unit_price) AS max_price,
       count(DISTINCT order_id) AS order_count
FROM u WHERE copies > 0 GROUP BY round_no, product_id
"""

_RUNNING = """
WITH pb AS (SELECT order_id, input_number, sum(quantity) AS s, count(quantity) AS c FROM order_lines GROUP BY ALL),
rt AS (SELECT order_id, input_number,
              CASE WHEN sum(c) OVER w > 0 THEN CAST(sum(s) OVER w AS BIGINT) END AS total,
              row_number() OVER (PARTITION BY order_id ORDER BY input_number) AS seq
       FROM pb WINDOW w AS (PARTITION BY order_id ORDER BY input_number ROWS UNBOUNDED PRECEDING)),
st AS (SELECT *, lag(total) OVER (PARTITION BY order_id ORDER BY input_number) AS previous FROM rt)
"""
ORDER_TOTALS_CHANGELOG_SQL = _RUNNING + """
SELECT order_id, input_number, '+I' AS op, total AS quantity FROM st WHERE seq = 1
UNION ALL SELECT order_id, input_number, '-U', previous FROM st WHERE seq > 1 AND total IS DISTINCT FROM previous
UNION ALL SELECT order_id, input_number, '+U', total FROM st WHERE seq > 1 AND total IS DISTINCT FROM previous
"""
ORDER_TOTALS_UPSERTS_SQL = _RUNNING + """
SELECT order_id, input_number, total AS quantity FROM st WHERE seq = 1 OR total IS DISTINCT FROM previous
"""

COUNTRY_TOTAL_VIEW_BATCHES_SQL = """
WITH b AS (SELECT input_number AS batch FROM order_lines UNION SELECT input_number FROM order_records),
h AS (SELECT batch, order_id, ship_country,
             row_number() OVER (PARTITION BY batch, order_id ORDER BY entry_ts DESC, input_number DESC, ship_country DESC NULLS LAST) AS rn
      FROM b JOIN order_records ON input_number <= batch)
SELECT batch AS input_number, ship_country, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM h JOIN order_lines l USING (order_id) WHERE rn = 1 AND l.input_number <= batch GROUP BY batch, ship_country
"""
ORDER_SIZE_DISTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT input_number AS batch FROM order_lines),
t AS (SELECT batch, order_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM b JOIN order_lines ON input_number <= batch GROUP BY ALL)
SELECT batch AS input_number, quantity, count(*) AS order_count FROM t GROUP BY batch, quantity
"""

_HEADER_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in RECORD_COLUMNS if c not in ("order_id", "entry_ts",
                                                                                          "input_number"))
ORDER_HEADER_LATEST_SQL = f"""
SELECT {', '.join(RECORD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY entry_ts DESC, input_number DESC, {_HEADER_TIE_BREAK}) AS rn
  FROM order_records) WHERE rn = 1
"""

ORDER_APPEND_ROUNDS_SQL = """
WITH m AS (SELECT coalesce(max(order_id), 0) AS m FROM order_records)
SELECT m + k AS order_id,
       CAST(CASE WHEN k <= 100 THEN 1 WHEN k <= 300 THEN 2 WHEN k <= 600 THEN 3 ELSE 4 END AS INTEGER) AS round_no,
       CAST(11 AS INTEGER) AS product_id, CAST(14 AS FLOAT) AS unit_price,
       CAST(45 + (m + k) % 10 AS INTEGER) AS quantity, CAST(0 AS FLOAT) AS discount
FROM m, range(1, 1001) AS r(k)
"""
