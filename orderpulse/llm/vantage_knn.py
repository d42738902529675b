"""Nearest neighbours of vectors by vantage-point trees, one tree per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm import shards

LEAF_ROWS = 128


def usable(vector: Column) -> Column:
    """True for vectors that are not null, not all zero and hold only finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``; equal rows give equal figures."""
    gap = a[:, None, :] - b[None, :, :]
    return np.sqrt((gap * gap).sum(axis=2))


class VantageTree:
    """Each node halves its points by their distance to its first point, the vantage point."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.vectors, self.nodes = ids, vectors, []
        self._build(np.arange(len(ids)), leaf_rows)

    def _build(self, rows: np.ndarray, leaf_rows: int) -> int:
        at = len(self.nodes)
        self.nodes.append((rows, None, 0, 0))
        if len(rows) > leaf_rows:
            away = distances(self.vectors[rows[:1]].astype("float64"), self.vectors[rows].astype("float64"))[0]
            middle = float(np.median(away))
            inner = away <= middle
            if not inner.all():
                self.nodes[at] = (rows[:1], middle, self._build(rows[inner], leaf_rows),
                                  self._build(rows[~inner], leaf_rows))
        return at

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` per query; places without a match have an infinite score."""
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo("int64").max)

        def look(at: int, who: np.ndarray) -> None:
            if not len(who):
                return
            rows, middle, inner, outer = self.nodes[at]
            if middle is None:
                for part in np.array_split(who, -(-len(who) * len(rows) // 60_000)):
                    away = distances(queries[part], self.vectors[rows].astype("float64"))
                    ids = np.broadcast_to(self.ids[rows], away.shape)
                    away = np.where(ids == own[part][:, None], np.inf, away)
                    away, ids = np.hstack([best[part], away]), np.hstack([names[part], ids])
                    order = np.lexsort((ids, away), axis=1)[:, :k]
                    best[part], names[part] = np.take_along_axis(away, order, 1), np.take_along_axis(ids, order, 1)
                return
            away = distances(queries[who], self.vectors[rows].astype("float64"))[:, 0]
            near = away <= middle
            look(inner, who[near])
            look(outer, who[~near])
            # The rounding margin keeps ties at the very edge of the ball.
            reach = np.abs(away - middle) * factor <= best[who, -1] * (1 + 1e-9) + 1e-12
            look(outer, who[near & reach])
            look(inner, who[~near & reach])

        look(0, np.arange(len(queries)))
        return best, names


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 10,
                    factor: float = 1.0, shard_rows: int = shards.SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    A branch is left out when the query's distance to the dividing sphere,
    times ``factor``, exceeds the ``k``-th distance found so far. A factor of
    1 gives exact results; larger ones visit fewer branches and may miss some.

    Returns query_id, rank (from 1), match_id and score; ties go to the
    smaller id, and a query never finds its own id. Rows with a null id, an
    unusable vector (see ``usable``) or another length than most vectors take
    no part. Of rows that share an id, the smallest vector counts. Queries
    without any candidate, and empty tables, give no rows.
    """
    table = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("value")).where(
        F.col("id").isNotNull() & usable(F.col("value")))
    rows, asked = table(vectors), table(queries)
    common = rows.groupBy(F.size("value").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 0
    read = lambda t: t["value"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    rows, asked = (x.where(F.size("value") == width) for x in (rows, asked))

    def search(tree: VantageTree, block: tuple, count: int) -> Iterator[tuple]:
        ids, values = block
        best, names = tree.search(values.astype("float64"), ids, count, factor)
        for i, query in enumerate(ids):
            real = np.isfinite(best[i])
            yield query, names[i][real], best[i][real]

    index, parts = shards.packed(rows, shard_rows, read, VantageTree)
    blocks, _ = shards.packed(asked, shards.BLOCK_ROWS, read, lambda ids, values: (ids, values))
    return shards.nearest(index, parts, blocks, k, search)
