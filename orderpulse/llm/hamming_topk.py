"""Exact top-k search over 64-bit codes by Hamming distance, with one hash index per code segment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm import shards

SEGMENTS = 4
BITS = 64 // SEGMENTS


def sign_code(vector: Column) -> Column:
    """Up to 64 leading components as one code: bit i is set where component i is above zero."""
    bits = F.transform(F.slice(vector, 1, 64), lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    return F.aggregate(bits, F.expr("0L"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))


@cache
def flips(weight: int) -> np.ndarray:
    """All segment values with exactly ``weight`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), weight)], dtype="int64")


class SegmentIndex:
    """Rows listed by the value of each of the code's segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes.view("uint64")
        self.rows, self.starts = [], []
        for s in range(SEGMENTS):
            value = self.segment(self.codes, s)
            self.rows.append(np.argsort(value, kind="stable").astype("int32"))
            self.starts.append(np.searchsorted(value[self.rows[-1]], np.arange((1 << BITS) + 1)).astype("int32"))

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(s * BITS)).astype("int64") & ((1 << BITS) - 1)

    def bucket_rows(self, s: int, values: np.ndarray) -> np.ndarray:
        """Rows whose segment ``s`` has one of ``values``."""
        first, last = self.starts[s][values], self.starts[s][values + 1]
        full = last > first
        first, size = first[full], (last - first)[full]
        if not len(size):
            return np.empty(0, dtype="int32")
        step = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        return self.rows[s][step + np.arange(size.sum())]

    def search(self, own: int, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` rows: ids and distances, ties to the smaller id.

        Segments are searched in turn, first for equal values, then for values
        one bit away, and so on. Once radius r is done in the first j segments
        and r-1 in the others, every row nearer than SEGMENTS*r + j has been
        seen, so the search ends when the k-th verified distance is below that.
        """
        seen = np.zeros(len(self.ids), dtype=bool)
        seen[np.searchsorted(self.ids, own):np.searchsorted(self.ids, own, "right")] = True
        ids, far = np.empty(0, dtype="int64"), np.empty(0, dtype="int64")
        for radius in range(BITS + 1):
            for s in range(SEGMENTS):
                rows = self.bucket_rows(s, int(self.segment(code, s)) ^ flips(radius))
                rows = np.unique(rows[~seen[rows]])
                if len(rows):
                    seen[rows] = True
                    ids = np.concatenate([ids, self.ids[rows]])
                    far = np.concatenate([far, np.bitwise_count(self.codes[rows] ^ code).astype("int64")])
                    order = np.lexsort((ids, far))[:k]
                    ids, far = ids[order], far[order]
                if len(ids) == k and far[-1] < SEGMENTS * radius + s + 1 or seen.all():
                    return ids, far
        return ids, far


def nearest_codes(codes: DataFrame, queries: DataFrame, id_col: str, code_col: str, k: int = 10,
                  shard_rows: int = shards.SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``codes`` with the fewest differing bits for each row of ``queries``.

    Codes are longs, read as 64 bits. Returns query_id, rank (from 1),
    match_id and score (the distance); ties go to the smaller id, and a query
    never finds its own id. Rows with a null id or code take no part; of rows
    that share an id, the smallest code counts. Empty tables give no rows.
    """
    table = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).cast("long").alias("value")).dropna()
    read = lambda t: t["value"].to_numpy()

    def search(index: SegmentIndex, block: tuple, count: int) -> Iterator[tuple]:
        for query, code in zip(block[0], block[1].view("uint64")):
            yield query, *index.search(query, code, count)

    index, parts = shards.packed(table(codes), shard_rows, read, SegmentIndex)
    blocks, _ = shards.packed(table(queries), shards.BLOCK_ROWS, read, lambda ids, values: (ids, values))
    return shards.nearest(index, parts, blocks, k, search)
