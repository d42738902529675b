"""Align two tokenizers' tokens of the same text by the bytes they cover.

Tokens of neither tokenizer reach from a word into the space after it, so each
distinct word of a block of texts is encoded and aligned once. All tokens are
sorted by start; a group of tokens ends where the next start reaches the
greatest end so far. How many documents link a pair of ids is counted over the
corpus: every block hands in its distinct pairs once, and gets back the counts
of those pairs only.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderpulse.llm.bpe import byte_letters
from orderpulse.session import run_folder, shared_root

# How byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = regex.compile(r"\s{10000}")  # the fast encoder can't split longer runs
WORD_END = re.compile(r"(?<=\S) ")
SPACES = re.compile(r"\s ")
BLOCK_BYTES = 1 << 20
KNOWN_WORDS = 50_000
ENCODED = "block long, words binary, docs binary, pairs array<struct<pair:long,docs:long>>"
ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class TokenPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), from the contents of their files."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        self.source = bpe_json
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocab = {bytes(map(byte_of.get, token)): i for token, i in json.loads(bpe_json)["model"]["vocab"].items()}
        self.fast, self.slow = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=vocab, special_tokens={}), None
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (1 + max(vocab.values()))
        for token, i in vocab.items():
            self.a_bytes[i] = token
        names = self.pieces.id_to_piece(list(range(self.pieces.get_piece_size())))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the SentencePiece model has pieces that reach over the end of a word")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token of A and of B."""
        return np.array(list(map(len, self.a_bytes)), dtype="int64"), np.array(list(map(len, self.b_bytes)), dtype="int64")

    def encode(self, words: list[str]) -> list[tuple | None]:
        """Ids of both tokenizers for words after a space; None if the tokens of either don't spell that."""
        spaced = [" " + w for w in words]
        a = [self.split_slowly(w) if len(w) > 10_000 and LONG_SPACE.search(w) else self.fast.encode_ordinary(w) for w in spaced]
        b = self.pieces.encode(words, num_threads=1)  # it adds the space itself, but not to nothing
        b = [ids or [self.pieces.piece_to_id("▁")] for ids in b]
        spell = lambda tokens, ids: b"".join([tokens[i] for i in ids])
        return [(x, y) if spell(self.a_bytes, x) == w.encode() == spell(self.b_bytes, y) else None for w, x, y in zip(spaced, a, b)]

    def split_slowly(self, word: str) -> list[int]:
        if not self.slow:
            self.slow = Tokenizer.from_str(self.source)
            self.slow.encode_special_tokens = True
        return self.slow.encode(word, add_special_tokens=False).ids


def split_words(text: str) -> list[str]:
    """``text`` cut at spaces after other characters than white space."""
    return (WORD_END.split(text) if SPACES.search(text) or text[0] == " " else text.split(" ")) if text else []


def groups_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group number of each interval; a group ends where the next start reaches the greatest end so far."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), dtype="int64")
    groups[order] = np.cumsum(opens) - 1
    return groups


class Aligned:
    """The tokens of some words, end to end, with all their links."""

    def __init__(self, a: tuple, b: tuple, a_sizes: np.ndarray, b_sizes: np.ndarray):
        (self.a, self.a_words), (self.b, self.b_words) = flat(a), flat(b)
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        a_starts, b_starts = a_ends - a_sizes[self.a], b_ends - b_sizes[self.b]
        groups = groups_of(np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends]))
        self.a_groups, self.b_groups = groups[:len(self.a)], groups[len(self.a):]
        first = np.searchsorted(b_ends, a_starts, side="right")
        links = np.searchsorted(b_starts, a_ends, side="left") - first
        left = np.repeat(np.arange(len(self.a)), links)
        right = np.arange(len(left)) - np.repeat(np.cumsum(links) - links - first, links)
        self.words = self.a_words[left]
        self.pairs = (self.a[left] << 32) | self.b[right]


def small(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def lists(values: list) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as their sizes and all their numbers."""
    return small(np.fromiter(map(len, values), "int64", len(values))), small(np.fromiter(chain.from_iterable(values), "int64"))


def flat(column: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ``lists``, and which list each is from."""
    return column[1].astype("int64"), np.repeat(np.arange(len(column[0])), column[0])


def stored(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value))


def loaded(column: pa.ChunkedArray) -> object:
    return pickle.loads(zstandard.decompress(column[0].as_py()))


def spelled(aligned: Aligned, rows: int) -> tuple[list[str], np.ndarray]:
    """``a1,a2|b1;a3|b2`` of each word (ids by group), and its number of groups."""
    words = np.concatenate([aligned.a_words, aligned.b_words])
    groups = np.concatenate([aligned.a_groups, aligned.b_groups])
    side = np.repeat([0, 1], [len(aligned.a), len(aligned.b)])
    order = np.lexsort((side, groups))  # stable: ids of one side keep their order
    ids, groups, side, words = np.concatenate([aligned.a, aligned.b])[order], groups[order], side[order], words[order]
    opens = np.ones(len(ids), dtype=bool)
    opens[1:] = groups[1:] != groups[:-1]
    turns = np.zeros(len(ids), dtype=bool)
    turns[1:] = side[1:] != side[:-1]
    parts = [mark + str(i) for mark, i in zip(np.where(opens, ";", np.where(turns, "|", ",")).tolist(), ids.tolist())]
    ends = np.searchsorted(words, np.arange(rows + 1))
    return ["".join(parts[i:j])[1:] for i, j in zip(ends[:-1], ends[1:])], np.bincount(words[opens], minlength=rows)


def linked_pairs(found: Aligned, docs: tuple, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids linked in a block, and in how many of its documents each is."""
    pairs, place = np.unique(found.pairs, return_inverse=True)
    if not len(pairs):
        return pairs, pairs
    starts = np.searchsorted(found.words, np.arange(rows + 1))
    words, of = flat(docs)
    held = np.unique(of * rows + words)  # each word once a document
    words, of = held % rows, held // rows
    sizes = starts[words + 1] - starts[words]
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts[words], sizes)
    return pairs, np.bincount(np.unique(np.repeat(of, sizes) * len(pairs) + place[at]) % len(pairs), minlength=len(pairs))


def encode(documents: DataFrame, bpe_json: str, piece_model: bytes, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """The distinct words of blocks of about ``block_bytes`` of text with their ids, and each document as numbers of such words.

    A block also holds its distinct linked pairs, and how many of its documents link each.
    """

    def packed(block: int, ids: list, texts: list[list[int]], encoded: list[tuple | None], sizes: tuple) -> pa.RecordBatch:
        changed = {i for i, found in enumerate(encoded) if found is None}
        docs = lists([() if changed and not changed.isdisjoint(words) else words for words in texts])
        words = tuple(lists([x[side] if x else () for x in encoded]) for side in (0, 1))
        pairs, counts = linked_pairs(Aligned(*words, *sizes), docs, len(encoded))
        counted = pa.StructArray.from_arrays([pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())], ["pair", "docs"])
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([stored(words)], pa.binary()), pa.array([stored((ids, docs))], pa.binary()),
             pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), counted)], ["block", "words", "docs", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block, size = TokenPair(bpe_json, piece_model), TaskContext.get().partitionId() << 32, 0
        sizes, known = pair.sizes(), {}
        ids, texts, number = [], [], {}

        def end_block() -> pa.RecordBatch:
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = [w for w in number if w not in known]
            known.update(zip(new, pair.encode(new)))
            return packed(block, ids, texts, [known[w] for w in number], sizes)

        for batch in batches:
            for row_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                if ids and size + len(text) > block_bytes:
                    yield end_block()
                    block, size, ids, texts, number = block + 1, 0, [], [], {}
                size += len(text)
                ids.append(row_id.as_py())
                texts.append([number.setdefault(w, len(number)) for w in split_words(text)])
        if ids:
            yield end_block()

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, ENCODED)


def align_tokenizers(documents: DataFrame, bpe_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of two tokenizers cover each text, one row per row of ``documents``.

    ``bpe_json`` is the content of a byte-level BPE tokenizer file (A), which
    gets the text after one space; ``piece_model`` that of a SentencePiece
    model (B), which adds the space itself. Columns: ``n_a``, ``n_b`` tokens;
    ``groups``, the ids between bytes where tokens of both end, written as
    ``a1,a2|b1;a3|b2``; ``n_groups``; ``n_links``, the pairs of an A and a B
    token that share bytes; ``count_sum``, summed over links, the number of
    documents in which that pair of ids is linked; and ``n_best``, the links
    whose pair is the most frequent one of its A id, ties included.

    Null and empty texts, and texts that either tokenizer changes, have no
    tokens: zeros and an empty ``groups``. Rows with a null or repeated id
    are kept and counted one by one. An empty table gives no rows.
    """
    spark = documents.sparkSession
    shared_root(spark)
    folder = run_folder(spark, "token_alignment")
    sizes = TokenPair(bpe_json, piece_model).sizes()
    encode(documents, bpe_json, piece_model, id_col, text_col, block_bytes).write.parquet(folder)
    encoded = spark.read.schema(ENCODED)
    pairs = encoded.parquet(folder).select("block", F.inline("pairs"))
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", 32))
    top = counts.groupBy("a").agg(F.max("n").alias("top"))
    scored = pairs.drop("docs").join(counts.join(top, "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "pair")

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        words, (ids, docs) = loaded(table["words"]), loaded(table["docs"])
        found, rows = Aligned(*words, *sizes), len(words[0][0])
        known = known.sort_by("pair")
        place = np.searchsorted(known["pair"].to_numpy(), found.pairs)
        n, best = known["n"].to_numpy()[place], known["best"].to_numpy()[place]
        groups, n_groups = spelled(found, rows)
        text, of = flat(docs)
        ends = np.searchsorted(of, np.arange(len(ids) + 1))

        def total(of_words: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(of_words[text], dtype="int64")])[ends])

        count = lambda at: total(np.bincount(at, minlength=rows))
        summed = np.diff(np.concatenate([[0], np.cumsum(n)])[np.searchsorted(found.words, np.arange(rows + 1))])
        spelling = [groups[w] for w in text.tolist()]
        return pa.table({"id": pa.array(ids, pa.int64()), "n_a": count(found.a_words), "n_b": count(found.b_words), "n_groups": total(n_groups),
                         "n_links": count(found.words), "n_best": count(found.words[best]), "count_sum": total(summed),
                         "groups": pa.array([";".join(spelling[i:j]) for i, j in zip(ends[:-1], ends[1:])], pa.string())})

    return encoded.parquet(folder).drop("pairs").groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(score, ALIGNED)
