"""Byte-pair encoding with word ends: frequent words from a compiled lexicon, all others merged exactly."""

from __future__ import annotations

import heapq
import io
import json
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderpulse.llm.lexicon import Lexicon, compile_lexicon
from orderpulse.session import run_folder, shared_root

LEXICON_WORDS = 60_000
COUNTED_AT_ONCE = 300_000
MEMO_WORDS = 600_000
LONG_WORD = 64
SPACE = regex.compile(r"\s+")
SEPARATORS = regex.compile("[\x1c-\x1f]")  # white space to str.split, but not to the tokenizer
UNASSIGNED = regex.compile(r"\p{Cn}")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones stand for themselves, the others follow from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """The parts of a tokenizer file: how texts split, and which pairs merge in which order."""

    def __init__(self, source: str):
        self.source, parts = source, json.loads(source)
        model = parts["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + suffix] for c in letters]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.tokens = [b""] * (1 + max(*vocab.values(), *self.special.values()))
        for token, i in {**vocab, **self.special}.items():
            self.tokens[i] = token.encode()
        self.merged = np.array([new for _, new in self.merges.values()])
        pairs = np.array([a * len(self.tokens) + b for a, b in self.merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.library = None

    def pieces(self, word: str) -> list[bytes]:
        """The units within which pairs merge, normalised."""
        if word.isalpha() and (low := unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()).isalpha():
            return [low.encode()]
        if not word.isascii():
            if UNASSIGNED.search(word):  # the library may know newer characters than Python does
                self.library = self.library or Tokenizer.from_str(self.source)
                word = self.library.normalizer.normalize_str(word)
                back = {c: b for b, c in enumerate(byte_letters())}
                return [bytes(map(back.get, p)) for p, _ in self.library.pre_tokenizer.pre_tokenize_str(word)]
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        return [p.encode() for p in self.pattern.findall(word.lower())]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece: always the earliest-ranked pair first, the leftmost of equals.

        All pieces advance together, by one merge each a round.
        """
        out = [b"" if len(p) <= LONG_WORD else self._merge_long([*map(self.inner.__getitem__, p[:-1]), self.last[p[-1]]]) for p in pieces]
        short = np.array([i for i, ids in enumerate(out) if not ids], dtype="int64")
        if not len(short):
            return out
        sizes = np.array([len(pieces[i]) for i in short])
        letters = np.frombuffer(b"".join(pieces[i] for i in short), dtype="uint8")
        ids, who = np.array(self.inner)[letters], np.repeat(np.arange(len(short)), sizes)
        ends = np.cumsum(sizes) - 1
        ids[ends] = np.array(self.last)[letters[ends]]
        ranks = self._ranks(ids, who, np.arange(len(ids)))
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(who, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(who)))
            open_ = best < len(self.merged)
            done.append((who[~open_], ids[~open_]))
            ids, who, ranks, best = ids[open_], who[open_], ranks[open_], best[open_]
            at = np.flatnonzero(ranks == best)
            at = at[np.diff(who[at], prepend=-1) != 0]
            ids[at] = self.merged[ranks[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            ids, who, ranks = ids[keep], who[keep], ranks[keep]
            at -= np.arange(len(at))  # one place was lost before each later one
            for changed in (at, at[at > 0] - 1):
                ranks[changed] = self._ranks(ids, who, changed)
        who, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(who, kind="stable")
        cuts, ids = np.concatenate([[0], 4 * np.cumsum(np.bincount(who))]).tolist(), ids[order].astype("int32").tobytes()
        for i, a, b in zip(short.tolist(), cuts, cuts[1:]):
            out[i] = ids[a:b]
        return out

    def _ranks(self, ids: np.ndarray, who: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place; the number of merges if there is none."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] * len(self.tokens) + ids[after]
        hit = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        real = (self.pairs[hit] == pair) & (who[after] == who[at]) & (after > at)
        return np.where(real, self.pair_ranks[hit], len(self.merged))

    def _merge_long(self, ids: list[int]) -> bytes:
        """The same with a queue of pairs, whose time grows little faster than the length."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue: list[tuple] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (hit := self.merges.get((ids[at], ids[after[at]]))):
                heapq.heappush(queue, (hit[0], at, ids[at], ids[after[at]], hit[1]))

        for at in range(len(ids) - 1):
            offer(at)
        while queue:
            _, at, left, right, merged = heapq.heappop(queue)
            gone = after[at]
            if ids[at] != left or gone < 0 or ids[gone] != right:
                continue
            ids[at], ids[gone], after[at] = merged, -1, after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
            after[gone] = -1
            offer(before[at])
            offer(at)
        return packed(i for i in ids if i >= 0)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens as text, with a space between them."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


def packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, dtype="int32").tobytes()


def split_words(text: str) -> list[str]:
    return SPACE.split(text) if SEPARATORS.search(text) else text.split()


class Encoder:
    """Encodes texts; remembers a bounded number of words."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon):
        self.bpe, self.lexicon, self.memo = bpe, lexicon, {}

    def learn(self, words: set[str]) -> None:
        if len(self.memo) + len(words) > MEMO_WORDS:
            self.memo.clear()
        known = [(w, [w] if w in self.bpe.special else self.bpe.pieces(w)) for w in words]
        pieces = list({p for _, found in known for p in found if isinstance(p, bytes)})
        ids = {p: hit for p, hit in zip(pieces, self.lexicon.find(pieces)) if hit}
        unlisted = [p for p in pieces if p not in ids]
        ids.update(zip(unlisted, self.bpe.merge(unlisted)))
        ids |= {name: packed([i]) for name, i in self.bpe.special.items()}
        self.memo.update((w, ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found])) for w, found in known)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [self.bpe.at_special.split(t) if self.bpe.at_special and "<" in t else [t] for t in texts]
        words = [[[p] if p in self.bpe.special else split_words(p) for p in text] for text in parts]
        wanted = {w for text in words for part in text for w in part}
        if new := wanted.difference(self.memo):
            self.learn(new if len(self.memo) + len(new) <= MEMO_WORDS else wanted)
        return [np.frombuffer(b"".join([self.memo[w] for part in text for w in part]), dtype="int32") for text in words]


def frequent_pieces(documents: DataFrame, text_col: str, bpe: WordBpe, limit: int) -> list[bytes]:
    """The most frequent pieces of all texts. Words seen once in a large part of the texts are left out of the count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            pieces: Counter = Counter()
            for word, n in counts.items():
                if n > 1:
                    for piece in bpe.pieces(word):
                        pieces[piece] += n
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(pieces), pa.binary()), pa.array(list(pieces.values()), pa.int64())], ["piece", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").split())
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    shared_root(documents.sparkSession)
    counted = documents.select(F.col(text_col).cast("string")).mapInArrow(run, "piece binary, n long").where(F.length("piece") <= LONG_WORD)
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(limit)
    # The checkpoint makes an executor merge the partitions' best pieces; a plain collect would send them all to the driver.
    return [bytes(r["piece"]) for r in top.select("piece").checkpoint().collect()]


def share_lexicon(documents: DataFrame, text_col: str, bpe: WordBpe, limit: int) -> str:
    """Compile the frequent pieces, and hand the file to all executors; returns its name."""
    spark = documents.sparkSession
    pieces = frequent_pieces(documents, text_col, bpe, limit)
    data = io.BytesIO()
    np.save(data, compile_lexicon(dict(zip(pieces, bpe.merge(pieces)))))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data.getvalue()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_texts(documents: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """One row (id, ids, decoded) per row of ``documents``: token ids, and the text that they decode to.

    Ids are packed as little-endian unsigned 32-bit integers, four bytes each.
    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file with
    word ends; the ids equal that tokenizer's without added special tokens.
    The lexicon only saves time: unlisted words are merged by the same rules.
    Null texts count as empty and give no ids. Rows with a null id are kept.
    """
    bpe = WordBpe(tokenizer_json)
    name = share_lexicon(documents, text_col, bpe, lexicon_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(bpe, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                                                  pa.array([bpe.decode(x).decode() for x in ids], pa.string())], ["id", "ids", "decoded"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, ids binary, decoded string")
