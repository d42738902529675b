"""Trie of conversation openings: what many conversations begin with is stored, and would be trained on, once.

Turns are hashed, and conversations that are equal turn by turn merged. The
distinct ones are sorted and cut into ranges. Each range numbers its turns and
builds a ternary search tree over the numbers, inserting medians first; one
traversal without recursion then adds up its nodes. Only a range's first and
last branch can go on in another range. Those few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.session import run_folder, shared_root

RANGE_TURNS = 500_000
IDS_AT_ONCE = 50_000
WORDS = r"[^\x20\x09-\x0D]+"
ROOT = hashlib.md5(b"").digest()
FIGURES = "first_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
# What a range knows of a node. Of a boundary node, leaves, savings and children are those below its other children only.
RANGE_NODE = f"part long, node binary, parent binary, depth long, {FIGURES}, parent_first_id long, words long, boundary boolean"
NODE = f"node binary, parent binary, depth long, {FIGURES}, parent_first_id long"


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def paths(turns: DataFrame, ids: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row (id, path, words, node) per conversation: hash and words of each turn in order, and the key of its last node."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    # The length of the role keeps apart turns whose role and text join to the same string.
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"), F.unhex(F.md5(F.concat_ws(" ", F.char_length(role), role, text))).alias("hash"),
                    F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    rows = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = rows.select("id", F.transform("turns", lambda t: t["hash"]).alias("path"), F.transform("turns", lambda t: t["words"]).alias("words"))
    return rows.withColumn("node", F.aggregate("path", F.unhex(F.md5(F.lit(""))), lambda key, turn: F.unhex(F.md5(F.concat(key, turn)))))


class TernaryTree:
    """Sorted, distinct sequences of turn numbers, inserted medians first so that each level's search stays balanced."""

    def __init__(self, sequences: list[list[int]]):
        self.turn, self.low, self.next, self.high, self.path = [-1], [0], [0], [0], [0]
        self.ends: dict[int, int] = {}  # node: the sequence that ends there; node 0 is the root
        todo = [(0, len(sequences))]
        while todo:
            first, end = todo.pop()
            if first < end:
                middle = (first + end) // 2
                self.insert(sequences[middle], middle)
                todo += [(first, middle), (middle + 1, end)]

    def insert(self, sequence: list[int], number: int) -> None:
        parent = 0
        for turn in sequence:
            side, at = self.next, parent
            while side[at] and self.turn[side[at]] != turn:
                at = side[at]
                side = self.low if turn < self.turn[at] else self.high
            if not side[at]:
                side[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.low, 0), (self.next, 0), (self.high, 0), (self.path, number)):
                    column.append(value)
            parent = side[at]
        self.ends[parent] = number

    def walk(self) -> tuple[list[int], list[int], list[int]]:
        """Nodes from the root down, each with the place of its parent in that list, and its depth."""
        order, parents, depths, todo = [], [], [], [(0, -1, 0)]
        while todo:
            node, parent, depth = todo.pop()
            place = len(order)
            order.append(node)
            parents.append(parent)
            depths.append(depth)
            siblings = [self.next[node]]
            while siblings:
                at = siblings.pop()
                if at:
                    todo.append((at, place, depth + 1))
                    siblings += [self.low[at], self.high[at]]
        return order, parents, depths


def shared_turns(a: list[bytes], b: list[bytes]) -> int:
    """How many turns two conversations have in common before they differ."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def range_nodes(part: int, table: pa.Table) -> pa.Table:
    """The nodes of one range of distinct conversations (path, words, n, first_id)."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("path", "words", "n", "first_id"))))
    number = {turn: i for i, turn in enumerate(sorted({turn for path, *_ in rows for turn in path}))}
    tree = TernaryTree([[number[turn] for turn in path] for path, *_ in rows])
    order, parents, depths = tree.walk()
    size = len(order)
    edge_depth = [max(shared_turns(path, rows[0][0]), shared_turns(path, rows[-1][0])) for path, *_ in rows]
    keys, members, first, words, leaves, saved, children = [ROOT] * size, [0] * size, [None] * size, *([0] * size for _ in range(4))
    edge = [depth <= edge_depth[tree.path[node]] for node, depth in zip(order, depths)]
    for place in range(size):
        path, path_words, n, first_id = rows[tree.path[order[place]]]
        if parents[place] >= 0:
            keys[place] = hashlib.md5(keys[parents[place]] + path[depths[place] - 1]).digest()
            words[place] = path_words[depths[place] - 1]
        if order[place] in tree.ends:
            members[place], first[place] = rows[tree.ends[order[place]]][2:]
    for place in range(size - 1, 0, -1):
        parent = parents[place]
        members[parent] += members[place]
        first[parent] = first[place] if first[parent] is None else min(first[parent], first[place])
        if not edge[place]:
            leaves[place] += not children[place]
            saved[place] += (members[place] - 1) * words[place]
            leaves[parent] += leaves[place]
            saved[parent] += saved[place]
            children[parent] += 1
    over = [keys[p] if p >= 0 else None for p in parents]
    over_first = [None if p < 0 or edge[p] else first[p] for p in parents]
    schema = arrow_schema(RANGE_NODE)
    columns = [[part] * size, keys, over, depths, first, members, children, leaves, saved, over_first, words, edge]
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def settle(table: pa.Table) -> pa.Table:
    """Finish the merged boundary nodes, from the deepest up."""
    rows = sorted(table.to_pylist(), key=lambda r: -r["depth"])
    known = {r["node"]: r for r in rows}
    for row in rows:
        row["n_leaves"] += not row["n_children"]
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        parent = known.get(row["parent"])
        row["parent_first_id"] = parent and parent["first_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    return pa.Table.from_pylist(rows, schema=arrow_schema(NODE))


def build_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text", range_turns: int = RANGE_TURNS) -> tuple[DataFrame, DataFrame]:
    """All openings of conversations as nodes of a trie, and the node at which each conversation ends.

    A node stands for the conversations that begin with the same turns (role
    and text); the root, of depth 0, for all. Nodes: ``node`` and ``parent``
    (keys), ``depth``, ``first_id`` (smallest conversation) and that of the
    parent, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    in its subtree) and ``saved_tokens``: the words that needn't be repeated
    if each node of its subtree is stored once. Ends: ``id`` and ``node``.

    Turns go by their number, null first, and equal numbers by the hash of the
    turn, repeated rows included. A null role or text counts as empty. Rows
    without an id are left out. ``ids`` may name further conversations, which
    have no turns and end at the root. Without conversations there are no
    nodes. One task holds one whole conversation, at 24 bytes a turn.
    """
    spark = turns.sparkSession
    shared_root(spark)
    folder = run_folder(spark, "prefix_trie")
    paths(turns, ids, id_col, turn_col, role_col, text_col).write.parquet(f"{folder}/paths")
    known = spark.read.parquet(f"{folder}/paths")
    distinct = known.groupBy("path", "words").agg(F.count("*").alias("n"), F.min("id").alias("first_id"))
    ranges = 1 + (known.agg(F.sum(F.size("path"))).first()[0] or 0) // range_turns

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := list(batches)) else None
        if table and table.num_rows:
            yield from range_nodes(TaskContext.get().partitionId(), table).to_batches()

    distinct.repartitionByRange(ranges, "path").mapInArrow(build, RANGE_NODE).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(RANGE_NODE).parquet(f"{folder}/nodes")
    edge, inner = nodes.where("boundary"), nodes.where("not boundary")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = edge.groupBy("node", "parent", "depth").agg(F.min("first_id").alias("first_id"), F.max("words").alias("words"), *total).checkpoint()
    settled = merged.groupBy().applyInArrow(settle, NODE)
    columns = [part.split()[0] for part in NODE.split(", ")]
    # A boundary node may have very many children, so each range looks up its own.
    over = edge.select("part", "node").join(merged.select("node", F.col("first_id").alias("parent_first_id")), "node").withColumnRenamed("node", "parent")
    below = inner.where("parent_first_id is null").drop("parent_first_id").join(over, ["part", "parent"])
    found = inner.where("parent_first_id is not null").select(columns).union(below.select(columns)).union(settled)
    return found, known.select("id", "node")


def ending_digests(ends: DataFrame) -> DataFrame:
    """One row (node, n_ends, ends_sha256) per node at which conversations end: SHA-256 of their ids, ascending, joined by commas.

    Ids are sorted and joined in ranges first, so a node at which very many
    end costs the task that hashes it little more than their bytes.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, IDS_AT_ONCE):
                part = batch.slice(first, IDS_AT_ONCE)
                nodes, ids = part.column("node").to_pylist(), part.column("id").to_pylist()
                starts = [i for i in range(len(ids)) if i == 0 or nodes[i] != nodes[i - 1]]
                spans = list(zip(starts, [*starts[1:], len(ids)]))
                yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()),
                                                  pa.array([j - i for i, j in spans], pa.int64()),
                                                  pa.array([",".join(map(str, ids[i:j])) for i, j in spans])], ["node", "first_id", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, node, n, state = [], None, 0, None
        make = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.int64(), pa.string()))],
                                                  ["node", "n_ends", "ends_sha256"])
        for batch in batches:
            for key, more, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "n", "ids"))):
                if key != node:
                    if state:
                        done.append((node, n, state.hexdigest()))
                    node, n, state = key, 0, hashlib.sha256()
                state.update((("," if n else "") + ids).encode())
                n += more
            if done:
                yield make()
                done = []
        if state:
            done = [(node, n, state.hexdigest())]
            yield make()

    joined = ends.repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(join, "node binary, first_id long, n long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(digest, "node binary, n_ends long, ends_sha256 string")
