"""Pack documents into sequences of a fixed length by best fit, keeping copies and one-sided sources apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 4096
SOURCE_LIMIT = 4
SHARD_ROWS = 20_000
SHARD_BYTES = 128 << 20
PACKED = "bin_id long, place int, id long, part int, offset long, length int"


class Bins:
    """Open bins listed by the room left in them.

    A bin's bitmap has ``source_limit`` bits for each source, set one after
    another as documents of it come in, and one bit for each duplicate
    cluster.
    """

    def __init__(self, capacity: int, source_limit: int):
        self.capacity, self.limit = capacity, source_limit
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a bin has room r
        self.taken: list[int] = []

    def put(self, length: int, source: int, cluster: int) -> int:
        """The bin that gets a document; ``source`` is the first of its bits and ``cluster`` its bit, or -1."""
        full = (1 << (source + self.limit - 1) if source >= 0 else 0) | (1 << cluster if cluster >= 0 else 0)
        left = self.rooms >> length
        room = length - 1
        while left:
            step = (left & -left).bit_length()
            room, left = room + step, left >> step
            here = self.by_room[room]
            for at in range(len(here) - 1, -1, -1):
                if not self.taken[here[at]] & full:
                    chosen = here.pop(at)
                    if not here:
                        self.rooms ^= 1 << room
                    return self._fill(chosen, room - length, source, cluster)
        self.taken.append(0)
        return self._fill(len(self.taken) - 1, self.capacity - length, source, cluster)

    def _fill(self, chosen: int, room: int, source: int, cluster: int) -> int:
        bits = self.taken[chosen]
        if source >= 0:
            bits |= (bits >> source & (1 << self.limit) - 1) + 1 << source
        self.taken[chosen] = bits | (1 << cluster if cluster >= 0 else 0)
        self.by_room[room].append(chosen)
        self.rooms |= 1 << room
        return chosen


def numbered(column: pa.ChunkedArray, width: int, first: int, least: int) -> tuple[np.ndarray, int]:
    """Bit positions for the values that occur ``least`` times or more, and the next free position; -1 for others and nulls."""
    codes = column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False).astype("int64")
    counts = np.bincount(codes[codes >= 0], minlength=1)
    places = np.where(counts >= least, np.cumsum(counts >= least) - 1, -1)
    found = np.where(codes >= 0, places[codes], -1)
    return np.where(found >= 0, first + width * found, -1), first + width * int((counts >= least).sum())


def pack(rows: pa.Table, capacity: int, source_limit: int) -> pa.Table:
    """Pack one shard, longest documents first."""
    source, free = numbered(rows["source"], source_limit, 0, source_limit + 1)
    cluster, _ = numbered(rows["cluster"], 1, free, 2)
    length, part, ids = rows["length"].to_numpy(), rows["part"].to_numpy(), rows["id"].fill_null(-1).to_numpy()
    source, cluster = np.where(length > 0, source, -1), np.where(length > 0, cluster, -1)
    order = np.lexsort((part, ids, -length))
    bins = Bins(capacity, source_limit)
    chosen = np.fromiter((bins.put(*x) for x in zip(length[order].tolist(), source[order].tolist(), cluster[order].tolist())), "int64", len(order))
    by_bin = np.argsort(chosen, kind="stable")
    order, chosen = order[by_bin], chosen[by_bin]
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    place = np.arange(len(chosen)) - np.repeat(starts, np.diff(starts, append=len(chosen)))
    shard = rows["shard"][0].as_py()
    placed = {"bin_id": (shard << 32) + chosen, "place": place.astype("int32"), "id": rows["id"].take(order), "part": part[order].astype("int32"),
              "offset": part[order].astype("int64") * capacity, "length": length[order].astype("int32")}
    return pa.table(placed | ({"text": rows["text"].take(order)} if "text" in rows.column_names else {}))


def pack_parts(parts: DataFrame, shards: int, capacity: int, source_limit: int) -> DataFrame:
    """Deal parts (id, part, total, source, cluster and perhaps text) of documents to shards, and pack each shard."""
    own = F.when(F.col("total") > capacity, F.concat_ws("", F.lit("parts of "), "id"))
    dealt = parts.withColumns({"cluster": F.coalesce("cluster", own), "length": F.least(F.col("total") - F.col("part") * F.lit(capacity), F.lit(capacity))})
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("id", "part", "total", "source", "cluster"), F.lit(shards))).drop("total")
    # As many tasks as shards, so that none grows with the input.
    return dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(lambda table: pack(table, capacity, source_limit),
                                                                           PACKED + (", text string" if "text" in parts.columns else ""))


def pack_documents(documents: DataFrame, id_col: str, length_col: str, source_col: str, cluster_col: str,
                   capacity: int = CAPACITY, source_limit: int = SOURCE_LIMIT, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Assign every document to bins of ``capacity``: one row (bin_id, place, id, part, offset, length) per placed part.

    A document goes to the fullest bin that has room for it, holds fewer than
    ``source_limit`` documents of its source and none of its duplicate
    cluster; if there is none, it opens a bin. Documents are dealt by hash to
    shards of about ``shard_rows`` rows, and each shard fills bins of its own.

    Documents over ``capacity`` are cut into parts, which count like copies of
    each other. Null lengths count as 0; documents of length 0 are placed and
    conflict with nothing. A null source or cluster matches no other. Rows
    with a null id are placed like others and keep it; repeated rows are placed
    each. An empty table gives no rows.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0)).alias("total"),
                            F.col(source_col).cast("string").alias("source"), F.col(cluster_col).cast("string").alias("cluster"))
    last = F.greatest(F.ceil(F.col("total") / capacity) - 1, F.lit(0)).cast("int")
    shards = max(1, -(-rows.count() // shard_rows))
    return pack_parts(rows.withColumn("part", F.explode(F.sequence(F.lit(0), last))), shards, capacity, source_limit)


def pack_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               capacity: int = CAPACITY, source_limit: int = SOURCE_LIMIT, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pack whole texts into sequences of ``capacity`` words, equal texts apart: as ``pack_documents``, with the text of each part.

    Offset and length count words. The parts of a document, in order, join to
    exactly its text. Null texts have no words and stay null. Shards also have
    a bounded number of bytes, so long texts make more of them.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("whole"), F.col(source_col).cast("string").alias("source"))
    size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("whole")), F.lit(0))).first()
    shards = max(1, -(-size[0] // shard_rows), -(-size[1] // SHARD_BYTES))
    counted = rows.withColumns({"total": F.coalesce(F.regexp_count("whole", F.lit(r"\S+")), F.lit(0)).cast("long"), "cluster": F.xxhash64("whole").cast("string")})
    cut = F.regexp_extract_all("whole", F.lit(rf"\s*+(?:\S++\s*+){{1,{capacity}}}+"), F.lit(0))
    parts = counted.select("id", "total", "source", "cluster", F.posexplode(F.when(F.col("total") > capacity, cut).otherwise(F.array("whole"))).alias("part", "text"))
    return pack_parts(parts, shards, capacity, source_limit)
