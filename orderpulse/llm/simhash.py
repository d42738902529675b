"""SimHash near-duplicates: fingerprints linked through vantage-point trees over the Hamming distance.

Equal fingerprints are first merged into one point. A tree built from a
bounded sample of points deals all points into shards: each goes to the shard
it falls in, and also visits the shards that the ball around it overlaps. The
visitors of a shard are dealt into blocks, each of which meets the shard's own
points in a task of its own. Each task prunes its pairs with a tree of its own
and hands on one link per linked point, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.components import smallest_reachable
from orderpulse.session import shared_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SHARD_POINTS = 32_768
BLOCK_VISITORS = 262_144
SAMPLE_POINTS = 20_000
PAIRS_AT_ONCE = 1 << 18
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()  # for bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, dtype="uint8") == 32)
    span = min(shingle_words, len(words)) - 1
    starts = np.concatenate([[0], spaces + 1])[:len(words) - span].tolist()
    ends = np.concatenate([spaces, [len(line)]])[span:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], SEED) for i, j in zip(starts, ends)), dtype="uint64", count=len(starts))
    value = 0
    groups = np.arange(0, len(hashes), 255)  # a byte counts to 255
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, groups)
        for byte, ones in enumerate(lanes.view("uint8").reshape(-1, 8).sum(axis=0, dtype="int64").tolist()):
            value |= (2 * ones > len(hashes)) << (8 * byte + shift)
    return value


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            codes = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), "uint64", len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view("int64"))], ["id", "code"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where(
        F.col("id").isNotNull()).mapInArrow(run, "id long, code long")


def away(codes: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(codes ^ point).astype("int16")


def build_routes(sample: np.ndarray, depth: int) -> tuple | None:
    """Nested (vantage point, median distance, inner part, outer part); None for a shard."""
    if depth == 0 or len(sample) < 2:
        return None
    distance = away(sample, sample[0])
    middle = int(np.median(distance))
    inner = distance <= middle
    if inner.all():
        return None
    return sample[0], middle, build_routes(sample[inner], depth - 1), build_routes(sample[~inner], depth - 1)


def route(codes: np.ndarray, routes: tuple | None, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shard, at home) for each shard that a point falls in or, among those before its own, may have partners in."""
    found, homes, shard = [], np.zeros(len(codes), dtype="int32"), 0

    def walk(node: tuple | None, rows: np.ndarray, home: np.ndarray) -> None:
        nonlocal shard
        if node is None:
            homes[rows[home]] = shard
            found.append((rows, np.full(len(rows), shard, dtype="int32"), home))
            shard += 1
            return
        distance = away(codes[rows], node[0])
        for part, near, own in ((node[2], distance <= node[1] + max_bits, distance <= node[1]),
                                (node[3], distance > node[1] - max_bits, distance > node[1])):
            walk(part, rows[near], (home & own)[near])

    walk(routes, np.arange(len(codes)), np.ones(len(codes), dtype=bool))
    rows, shards, home = (np.concatenate(x) for x in zip(*found))
    keep = home | (shards < homes[rows])
    return rows[keep], shards[keep], home[keep]


def into_blocks(codes: np.ndarray, shards: np.ndarray, home: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, block): a point at home takes part in all blocks of its shard, a visitor in one."""
    copies = np.where(home, blocks[shards], 1)
    rows = np.repeat(np.arange(len(codes)), copies)
    block = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
    mixed = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return rows, np.where(home[rows], block, (mixed % blocks[shards].astype("uint64")).astype("int64")[rows])


def close_pairs(codes: np.ndarray, home: np.ndarray, max_bits: int, among_home: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs within ``max_bits``, of which one at least, or exactly one, is at home here."""
    todo = [(np.flatnonzero(home), np.arange(len(codes)) if among_home else np.flatnonzero(~home))]
    while todo:
        left, right = todo.pop()
        if not len(left) or not len(right):
            continue
        if len(left) * len(right) > PAIRS_AT_ONCE:
            distance, others = away(codes[left], codes[left[0]]), away(codes[right], codes[left[0]])
            middle = np.median(distance)
            inner = distance <= middle
            if not inner.all():
                todo += [(left[inner], right[others <= middle + max_bits]), (left[~inner], right[others > middle - max_bits])]
                continue
        for part in np.array_split(left, -(-len(left) * len(right) // PAIRS_AT_ONCE)):
            i, j = np.nonzero(np.bitwise_count(codes[part][:, None] ^ codes[right][None, :]) <= max_bits)
            yield part[i], right[j]


def join_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` (each row's smallest known member) after linking rows ``a`` with rows ``b``."""
    while True:
        ga, gb = groups[a], groups[b]
        open_ = ga != gb
        if not open_.any():
            return groups
        a, b, ga, gb = a[open_], b[open_], ga[open_], gb[open_]
        np.minimum.at(groups, np.maximum(ga, gb), np.minimum(ga, gb))
        while not np.array_equal(groups, up := groups[groups]):
            groups = up


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (id, code, component_id) per document: its fingerprint and the smallest id it is linked to, directly or not.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits. Null and blank texts have the fingerprint 0 and are
    linked like any other. Rows with a null id take no part; rows that share
    an id are fingerprinted one by one. An empty table gives no rows.
    """
    spark = documents.sparkSession
    shared_root(spark)
    codes = fingerprints(documents, id_col, text_col, shingle_words).checkpoint()
    points = codes.groupBy("code").agg(F.min("id").alias("id")).checkpoint()
    total = points.count()
    depth = max(0, int(np.ceil(np.log2(max(1, total) / SHARD_POINTS))))
    sample = points.where(F.pmod(F.xxhash64("code"), F.lit(max(1, total // SAMPLE_POINTS))) == 0 if depth else F.lit(False))
    routes = build_routes(np.sort(np.array([r[0] for r in sample.select("code").limit(2 * SAMPLE_POINTS).collect()], dtype="int64")).view("uint64"), depth)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            _, shards, home = route(pdf["code"].to_numpy().view("uint64"), routes, max_bits)
            found, counts = np.unique(shards[~home], return_counts=True)
            yield pd.DataFrame({"shard": found, "n": counts})

    # One block for each shard, or more where it has many visitors. There are fewer shards than sampled points.
    blocks = np.ones(2 ** depth, dtype="int64")
    if depth:
        for shard, n in points.select("code").mapInPandas(visits, "shard int, n long").groupBy("shard").agg(F.sum("n")).collect():
            blocks[shard] = -(-n // BLOCK_VISITORS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            codes = pdf["code"].to_numpy().view("uint64")
            rows, shards, home = route(codes, routes, max_bits)
            again, block = into_blocks(codes[rows], shards, home, blocks)
            rows = rows[again]
            yield pd.DataFrame({"shard": shards[again], "block": block, "code": pdf["code"].to_numpy()[rows], "id": pdf["id"].to_numpy()[rows], "home": home[again]})

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, values, home = ids[order], table["code"].to_numpy()[order].view("uint64"), table["home"].to_numpy()[order]
        groups = np.arange(len(ids))
        for a, b in close_pairs(values, home, max_bits, table["block"][0].as_py() == 0):
            groups = join_groups(groups, a, b)
        moved = groups != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[groups[moved]]})

    links = points.mapInPandas(deal, "shard int, block long, code long, id long, home boolean").groupBy("shard", "block").applyInArrow(link, "a long, b long")
    found = smallest_reachable(links)
    named = points.join(found, "id", "left").select("code", F.coalesce("component_id", "id").alias("component_id"))
    return codes.join(named, "code").select("id", "code", "component_id")
