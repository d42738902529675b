"""A word list with token-id outputs, stored as a minimal automaton in one memory-mapped file.

States that accept the same endings are stored once. Each edge carries the
number of words that sort before its branch; the numbers along a word's path
add up to its place in the list, where its token ids are found.
"""

from __future__ import annotations

import numpy as np

END = 0  # label of the edge that ends a word; byte b has the label b + 1
LABELS = 257


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """``entries`` has each word's ids as packed 32-bit integers. Returns one flat array: three sizes, then edge keys, edge targets, edge numbers, id offsets and ids."""
    words = sorted(entries)
    known: dict[tuple, int] = {}
    accepted: list[int] = []

    def state(first: int, last: int, depth: int) -> int:
        """The state that accepts the rest of words[first:last] after ``depth`` bytes."""
        edges = []
        if first < last and len(words[first]) == depth:
            edges.append((END, -1))
            first += 1
        while first < last:
            byte, at = words[first][depth], first
            while at < last and words[at][depth] == byte:
                at += 1
            edges.append((byte + 1, state(first, at, depth + 1)))
            first = at
        key = tuple(edges)
        if key not in known:
            known[key] = len(known)
            accepted.append(sum(1 if to < 0 else accepted[to] for _, to in edges))
        return known[key]

    start = state(0, len(words), 0)
    keys, targets, numbers = [], [], []
    for edges, at in known.items():
        before = 0
        for label, to in edges:
            keys.append(at * LABELS + label)
            targets.append(to)
            numbers.append(before)
            before += 1 if to < 0 else accepted[to]
    ids = [np.frombuffer(entries[w], dtype="int32") for w in words]
    offsets = np.cumsum([0, *map(len, ids)])
    return np.concatenate([[start, len(keys), len(words)], keys, targets, numbers, offsets, *ids]).astype("int32")


class Lexicon:
    """Looks up many words at once in a compiled array, in memory or memory-mapped."""

    def __init__(self, data: np.ndarray):
        self.start, edges, words = (int(x) for x in data[:3])
        self.keys, self.targets, self.numbers = data[3:3 + 3 * edges].reshape(3, edges)
        self.offsets, self.ids = data[3 + 3 * edges:][:words + 1], data[4 + 3 * edges + words:]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's token ids, packed, or None if it isn't listed."""
        found: list[bytes | None] = [None] * len(words)
        if not len(self.keys) or not words:
            return found
        sizes = np.fromiter(map(len, words), dtype="int64", count=len(words))
        letters = np.frombuffer(b"".join(words), dtype="uint8").astype("int64")
        begins = np.cumsum(sizes) - sizes
        who = np.arange(len(words))
        at, number = np.full(len(words), self.start), np.zeros(len(words), dtype="int64")
        depth = 0
        while len(who):
            ended = sizes[who] == depth
            label = np.zeros(len(who), dtype="int64")
            label[~ended] = letters[begins[who[~ended]] + depth] + 1
            key = at * LABELS + label
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            number = number + self.numbers[edge]
            for w, n in zip(who[known & ended].tolist(), number[known & ended].tolist()):
                found[w] = self.ids[self.offsets[n]:self.offsets[n + 1]].tobytes()
            go = known & ~ended
            who, at, number = who[go], self.targets[edge[go]], number[go]
            depth += 1
        return found
