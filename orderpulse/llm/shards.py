"""Search a stated set of queries against all rows, shard by shard.

The indexed rows are dealt into shards of a bounded number of rows, each of
which becomes one row holding a local index. The queries are dealt into
blocks of a bounded size. Every block then meets every shard in a task of its
own, which keeps only its best matches, so no task and no process holds more
than one shard and one block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
BLOCK_ROWS = 4_096
FOUND = "query_id long, match_id long, score double"


def one_per_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in ascending id order; of rows that share an id, the one with the smallest value."""
    columns = values.T[::-1] if values.ndim == 2 else (values,)
    order = np.lexsort((*columns, ids))
    ids = ids[order]
    keep = np.ones(len(ids), dtype=bool)
    keep[1:] = ids[1:] != ids[:-1]
    return ids[keep], values[order][keep]


def packed(df: DataFrame, rows_each: int, read: Callable[[pa.Table], np.ndarray],
           make: Callable[[np.ndarray, np.ndarray], object]) -> tuple[DataFrame, int]:
    """Deal ``df`` (id, value) by id into groups of about ``rows_each`` rows, each packed into one row."""
    groups = max(1, -(-df.count() // rows_each))

    def pack(table: pa.Table) -> pa.Table:
        ids, values = one_per_id(table["id"].to_numpy(), read(table))
        return pa.table({"part": table["part"][:1], "body": pa.array([pickle.dumps(make(ids, values))], pa.binary())})

    dealt = df.select("id", "value", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))
    return dealt.groupBy("part").applyInArrow(pack, "part int, body binary"), groups


def nearest(index: DataFrame, shards: int, blocks: DataFrame, k: int,
            search: Callable[[object, tuple, int], Iterator[tuple]]) -> DataFrame:
    """The ``k`` best matches of every query over all shards, ties to the smaller id.

    ``search`` gets a shard's index, a block (ids, values) and ``k``; it yields
    (query id, match ids, scores) with the best ``k`` of that shard.
    """
    queries = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"),
                            F.col("body").alias("block"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for body, block in zip(pdf["body"], pdf["block"]):
                for query, ids, scores in search(pickle.loads(body), pickle.loads(block), k):
                    yield pd.DataFrame({"query_id": np.int64(query), "match_id": ids.astype("int64"),
                                        "score": scores.astype("float64")})

    found = index.join(queries, "part").select("body", "block").mapInPandas(run, FOUND)
    by_query = Window.partitionBy("query_id").orderBy("score", "match_id")
    return (found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "match_id", "score"))
