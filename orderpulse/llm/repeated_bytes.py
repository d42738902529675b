"""Remove bytes that long repeated strings cover, with suffix arrays over shards of related pieces.

Any string of ``length`` bytes contains an anchor: its substring of
``core`` bytes with the smallest hash. Neighbouring strings that share an
anchor form one piece of text, and equal strings always lie in pieces with
equal anchors. So pieces are counted first, by anchor and content. What stands
alone under its anchor is not repeated, and equal pieces are repeated as a
whole. Only different pieces with one anchor need a closer look: they are
dealt to shards by anchor, and a suffix array of each shard shows which of
their strings come again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.suffix_array import permuted_prefixes, suffix_array
from orderpulse.session import run_folder, shared_root

LENGTH = 400
CORE = 200
SHARD_BYTES = 3_000_000
CROWD = 4_000
BLOCK = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype="uint64")
PIECES = "text_key long, first long, last long, anchor long, piece long"


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, for one block."""
    made = (np.full(BLOCK + (1 << 16), x, dtype="uint64") for x in (BASE, pow(BASE, -1, 2**64)))
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, dtype="uint64"), x[:-1]])) for x in made)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    count = len(x) - width + 1
    rows = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, dtype=x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def cut(text: bytes, length: int, core: int) -> tuple[np.ndarray, ...]:
    """First and last byte (exclusive), anchor hash and content hash of each piece of ``text``."""
    letters, found = np.frombuffer(text, dtype="uint8"), []
    up, down = powers()
    for begin in range(0, max(0, len(letters) - length + 1), BLOCK):
        part = letters[begin:begin + BLOCK + length - 1]
        total = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(LETTERS[part] * up[:len(part)])])
        hashes = mix((total[core:] - total[:-core]) * down[:len(part) - core + 1])
        lowest = window_minimum((hashes & ~PLACE) | np.arange(len(hashes), dtype="uint64"), length - core + 1) & PLACE
        first = np.flatnonzero(np.diff(lowest.astype("int64"), prepend=-1))
        last = np.append(first[1:], len(lowest)) + length - 1
        content = mix((total[last] - total[first]) * down[first] + (last - first).astype("uint64"))
        found.append((first + begin, last + begin, hashes[lowest[first]].view("int64"), content.view("int64")))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, dtype="int64"),) * 4


def pieces(texts: DataFrame, length: int, core: int) -> DataFrame:
    """The pieces of every (text_key, text) row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                found = [cut(t.as_py(), length, core) for t in part.column(1)]
                keys = np.repeat(part.column(0).to_numpy(), [len(x[0]) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                                                 ["text_key", "first", "last", "anchor", "piece"])

    return texts.select("text_key", "text").mapInArrow(run, PIECES)


def repeated_strings(shard: pa.Table, length: int) -> pa.Table:
    """The parts of each piece covered by ``length`` bytes that come again in the shard."""
    texts = [np.frombuffer(t.as_py(), dtype="uint8") for t in shard["text"]]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    joined = np.ones(ends[-1] + 1, dtype="int16")  # 0 ends the string, 1 ends a piece
    for text, end in zip(texts, ends):
        joined[end - 1 - len(text):end - 1] = text.astype("int16") + 2
    joined[-1] = 0
    order = suffix_array(joined, 258)
    shared = permuted_prefixes(joined, order)
    room = np.repeat(ends, sizes + 1) - 1 - np.arange(ends[-1])
    follows = np.append(shared[order[1:]], 0)  # common prefix with the next suffix
    longest = shared.copy()
    longest[order] = np.maximum(shared[order], follows)
    again = (longest[:-1] >= length) & (room >= length)
    edge = np.diff(np.concatenate([[0], again.astype("int8"), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1 + length
    owner = np.searchsorted(ends, first, "right")
    begins = (ends - 1 - sizes)[owner]
    return pa.table({"anchor": shard["anchor"].take(owner), "piece": shard["piece"].take(owner), "from": first - begins, "to": last - begins})


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   core: int = CORE, shard_bytes: int = SHARD_BYTES, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; overlapping occurrences count, and none crosses
    two documents. Returns (id, n_bytes, spans, kept) for each row: the maximal
    removed runs as (first, last) with last exclusive, and the other bytes.
    Null texts count as empty. Repeated rows repeat each other's text. Rows
    with a null id are treated like any other.

    Anchors with over ``crowd`` different pieces would overfill a shard. The
    strings of such pieces are counted one by one instead, across all tasks.
    """
    spark = documents.sparkSession
    shared_root(spark)
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("id", "text"))
    folder = run_folder(spark, "pieces")
    pieces(docs.where(F.length("text") >= length), length, core).write.parquet(folder)
    found = spark.read.parquet(folder)
    common = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = found.join(common, "anchor").checkpoint()

    kinds = found.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last")).alias("at")).checkpoint()
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (kinds.join(mixed, "anchor").groupBy("at.text_key")
              .agg(F.collect_list(F.struct("anchor", "piece", "kinds", "n", F.col("at.first").alias("first"), F.col("at.last").alias("last"))).alias("pieces")))
    texts = (docs.select("text_key", "text").join(wanted, "text_key").select("text", F.explode("pieces").alias("p"))
             .select("p.anchor", "p.piece", "p.kinds", "p.n", F.expr("substring(text, cast(p.first + 1 as int), cast(p.last - p.first as int))").alias("text"))
             .checkpoint())
    size = texts.where(F.col("kinds") <= crowd).agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    near = (texts.where(F.col("kinds") <= crowd).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
            .applyInArrow(lambda table: repeated_strings(table, length), "anchor long, piece long, from long, to long"))

    crowded = texts.where(F.col("kinds") > crowd).withColumn("text_key", F.xxhash64("anchor", "piece"))
    strings = pieces(crowded, length, length).select("text_key", "first", "piece")
    again = strings.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece")
    single = (strings.join(again, "piece").select("text_key", "first").join(crowded.select("text_key", "anchor", "piece"), "text_key")
              .select("anchor", "piece", F.col("first").alias("from"), (F.col("first") + length).alias("to")))

    whole = kinds.where("n > 1").select("anchor", "piece", F.lit(0).cast("long").alias("from"), (F.col("at.last") - F.col("at.first")).alias("to"))
    parts = whole.union(near).union(single)
    spans = (found.join(parts, ["anchor", "piece"]).groupBy("text_key")
             .agg(F.collect_set(F.struct((F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))).alias("covered")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text, covered in zip(batch.column(1), batch.column(2)):
                text, merged, at, rest = text.as_py(), [], 0, []
                for first, last in sorted((c["first"], c["last"]) for c in covered.as_py() or ()):
                    if merged and first <= merged[-1]["last"]:
                        merged[-1]["last"] = max(last, merged[-1]["last"])
                    else:
                        merged.append({"first": first, "last": last})
                for run in merged:
                    rest.append(text[at:run["first"]])
                    at = run["last"]
                runs.append(merged)
                kept.append(b"".join([*rest, text[at:]]))
            span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()), pa.array(runs, span), pa.array(kept, pa.binary())],
                                             ["id", "n_bytes", "spans", "kept"])

    return docs.join(spans, "text_key", "left").select("id", "text", "covered").mapInArrow(
        keep, f"id {documents.schema[id_col].dataType.simpleString()}, n_bytes long, spans array<struct<first:long,last:long>>, kept binary")
