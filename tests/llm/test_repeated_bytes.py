"""Suffix arrays and repeated strings against brute force, on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from orderpulse.llm.repeated_bytes import remove_repeats
from orderpulse.llm.suffix_array import permuted_prefixes, suffix_array


@pytest.mark.parametrize("symbols", [1, 2, 4, 250])
def test_suffix_array_and_prefixes(symbols):
    rnd = random.Random(symbols)
    for size in [*range(1, 30), 400]:
        text = [rnd.randrange(1, symbols + 1) for _ in range(size)]
        text[size // 2:size // 2 + size // 3] = text[:size // 3]
        text.append(0)
        order = suffix_array(np.array(text, dtype="int16"), symbols + 1)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == want
        prefixes = permuted_prefixes(np.array(text, dtype="int16"), order)
        for a, b in zip(want, want[1:]):
            same = next(i for i in range(len(text)) if text[a + i] != text[b + i])
            assert prefixes[b] == same


def plain(texts, length):
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                covered[i:i + length] = True
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        out.append((len(t), runs, bytes(b for b, c in zip(t, covered) if not c)))
    return out


@pytest.mark.parametrize(("crowd", "shard_bytes"), [(4000, 3_000_000), (3, 3000)])
def test_removal_equals_brute_force(spark, crowd, shard_bytes):
    rnd = random.Random(9)
    made = lambda n: "".join(rnd.choices("abcdefgh é", k=n))
    passages = [made(n) for n in (39, 40, 41, 60, 150)]
    texts = [None, "", "short", "x" * 500, "ab" * 300, made(40), *[made(rnd.randrange(200)) + rnd.choice(passages) + made(rnd.randrange(90)) for _ in range(120)]]
    texts += texts[5:20] + [passages[4] + passages[4][::-1] + passages[4]]
    df = spark.createDataFrame([(t, None if i == 30 else i, "x") for i, t in enumerate(texts)], "text string, doc_id long, kept string")
    got = {r["id"]: r for r in remove_repeats(df, length=40, core=20, crowd=crowd, shard_bytes=shard_bytes).collect()}
    assert len(got) == len(texts)
    for i, (size, runs, kept) in enumerate(plain(texts, 40)):
        r = got[None if i == 30 else i]
        assert (r["n_bytes"], len(r["spans"]), bytes(r["kept"])) == (size, runs, kept), i


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
