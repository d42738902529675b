"""Find and remove passages of test items in training text, with a suffix automaton over the items' words.

The automaton accepts every run of words of any item. Streaming a text
through it gives, at each word, the longest run ending there that some item
holds. Items are dealt over automata of a bounded size; one pass over the
texts is made for each, and one is enough for a few megabytes of items.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.session import shared_root

WINDOW_WORDS = 10
MAX_SHARE = 0.5
PIECE_WORDS = 20_000
AUTOMATON_BYTES = 4 << 20
# Digits, a-z and all bytes of other characters make words; A-Z becomes a-z, the rest a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
FOUND = "id long, text string, spans array<int>, items array<string>"
LEAKS = "id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>, kept string"


class SuffixAutomaton:
    """All runs of words in ``pieces`` of items; a run of ``window`` words, or a whole shorter item, is a match."""

    def __init__(self, pieces: Iterable[tuple[str | None, bytes, bool]], window: int):
        self.window, self.steps, self.links, self.sizes = window, [{}], [-1], [0]
        self.words: dict[bytes, int] = {}
        self.owners: dict[int, list] = {}  # state of a window: the items that hold it
        self.short: dict[int, list] = {}  # state of a whole shorter item: the items that are equal to it
        held = [(item, [self.words.setdefault(w, len(self.words)) for w in text.split()], short) for item, text, short in pieces]
        ends = []
        for _, words, _ in held:
            state = 0
            for word in words:
                state = self.grow(state, word)
            ends.append(state)
        for (item, words, short), end in zip(held, ends):
            if short:
                self.short.setdefault(end, []).append(item)
            state = length = 0
            for word in words:
                state, length = self.steps[state][word], length + 1
                if length >= window:
                    state = self.window_state(state)
                    self.owners.setdefault(state, []).append(item)
        self.owners = {state: tuple(set(items)) for state, items in self.owners.items()}
        self.near = self.nearest_short() if self.short else None
        self.shortest = min([window, *(self.sizes[s] for s in self.short)])

    def grow(self, last: int, word: int) -> int:
        """The state of the run of ``last`` with ``word`` after it."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.sizes[known] == self.sizes[last] + 1 else self.split(last, word, known)
        new = self.state(self.sizes[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            known = self.steps[last][word]
            self.links[new] = known if self.sizes[known] == self.sizes[last] + 1 else self.split(last, word, known)
        return new

    def split(self, last: int, word: int, known: int) -> int:
        """Give the runs that reach ``known`` from ``last`` and its suffixes a state of their own."""
        own = self.state(self.sizes[last] + 1, dict(self.steps[known]), self.links[known])
        self.links[known] = own
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = own
            last = self.links[last]
        return own

    def state(self, size: int, steps: dict, link: int) -> int:
        self.sizes.append(size)
        self.steps.append(steps)
        self.links.append(link)
        return len(self.sizes) - 1

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer run."""
        while self.sizes[self.links[state]] >= self.window:
            state = self.links[state]
        return state

    def nearest_short(self) -> list[int]:
        """For each state the longest whole short item that its runs end with, itself included; 0 if none."""
        near = [0] * len(self.sizes)
        for state in sorted(range(1, len(near)), key=self.sizes.__getitem__):
            near[state] = state if state in self.short else near[self.links[state]]
        return near

    def matches(self, text: bytes) -> tuple[list[int], set]:
        """Word ranges (start, end, start, end, ...) that lie in matches, in order of their end, and the matched items."""
        steps, links, sizes, shortest = self.steps, self.links, self.sizes, self.shortest
        spans: list[int] = []
        items: set = set()
        state = length = 0
        for end, word in enumerate(map(self.words.get, text.split()), 1):
            if word is None:
                state = length = 0
                continue
            while (to := steps[state].get(word)) is None:
                state = links[state]
                length = sizes[state]
            state = to
            length += 1
            if length < shortest:
                continue
            longest = 0
            if length >= self.window:
                longest = length
                items.update(self.owners[self.window_state(state)])
            if self.near:
                at = self.near[state]
                if at == state and sizes[at] > length:
                    at = self.near[links[at]]
                while at:
                    longest = max(longest, sizes[at])
                    items.update(self.short[at])
                    at = self.near[links[at]]
            if longest:
                if spans and spans[-2] == end - longest:
                    spans[-1] = end
                else:
                    spans += [end - longest, end]
        return spans, items


def merged(spans: list[int]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def automata(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[SuffixAutomaton]:
    """Automata over all items, built in tasks of their own. Long items are cut into pieces that share window - 1 words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = (text or "").encode().translate(PLAIN).split()
                texts = [b" ".join(words[i:i + PIECE_WORDS + window - 1]) for i in range(0, max(1, len(words) - window + 1), PIECE_WORDS)]
                if words:
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(texts), pa.string()), pa.array(texts, pa.binary()),
                                                      pa.array([len(words) < window] * len(texts))], ["item", "words", "short"])

    def build(table: pa.Table) -> pa.Table:
        pieces = zip(table["item"].to_pylist(), table["words"].to_pylist(), table["short"].to_pylist())
        return pa.table({"body": pa.array([pickle.dumps(SuffixAutomaton(pieces, window))], pa.binary())})

    texts = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    pieces = texts.mapInArrow(cut, "item string, words binary, short boolean").checkpoint()
    size = pieces.agg(F.sum(F.length("words"))).first()[0] or 0
    part = F.pmod(F.xxhash64("words"), F.lit(-(-size // AUTOMATON_BYTES) or 1))
    for row in pieces.distinct().groupBy(part).applyInArrow(build, "body binary").toLocalIterator():
        yield pickle.loads(row["body"])


def find_leaks(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = WINDOW_WORDS, max_share: float = MAX_SHARE) -> DataFrame:
    """Which words of each document also stand in a test item, as part of ``window`` equal words in a row.

    Texts are compared by their words: runs of digits, letters a-z in either
    case, and characters beyond ASCII. An item of fewer words matches as a
    whole. One row per row of ``documents``: ``n_words``; ``n_hit``, the
    words in matches; ``items``, the ids of matched items as sorted strings;
    ``spans``, the matches as byte ranges of the text; and ``kept``, the text
    without them, which is empty if more than ``max_share`` of the words were
    hit, and null if none was.

    Null and empty texts have no words. Rows with a null or repeated id are
    kept and judged one by one. Items without words match nothing; items
    without an id count as hits but aren't listed; items that share an id
    count as one. Without items nothing is hit.
    """
    spark = documents.sparkSession
    shared_root(spark)

    def scan(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value if shared else None
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    rows = []
                    for row_id, text, spans, items in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns)):
                        plain = (text or "").encode().translate(PLAIN)
                        more, hit = automaton.matches(plain) if automaton else ([], ())
                        spans, items = spans + more, items + [x for x in hit if x is not None]
                        rows.append(report(row_id, text, plain, merged(spans), items, max_share) if last else (row_id, text, spans, items))
                    yield from pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), shapes[last])], schema=shapes[last]).to_batches()
        return run

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    shapes = {False: pa.schema([("id", pa.int64()), ("text", pa.string()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]),
              True: pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                               ("spans", pa.list_(span)), ("kept", pa.string())])}
    found = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                             F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    waiting = None
    for automaton in automata(items, item_col, item_text_col, window):
        if waiting:
            found = found.mapInArrow(scan(waiting, False), FOUND).checkpoint()
        waiting = spark.sparkContext.broadcast(automaton)
    return found.mapInArrow(scan(waiting, True), LEAKS)


def report(row_id: int, text: str | None, plain: bytes, hits: list[tuple[int, int]], items: list[str], max_share: float) -> tuple:
    """The output row of one document."""
    if not hits:
        return row_id, len(plain.split()), 0, [], [], None
    words = [m.span() for m in WORD.finditer(plain)]
    n_hit = sum(end - start for start, end in hits)
    spans = [(words[start][0], words[end - 1][1]) for start, end in hits]
    whole, cuts = text.encode(), [0, *(x for span in spans for x in span), len(plain)]
    kept = b"" if n_hit > max_share * len(words) else b"".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
    return row_id, len(words), n_hit, sorted(set(items)), [{"start": a, "end": b} for a, b in spans], kept.decode()
