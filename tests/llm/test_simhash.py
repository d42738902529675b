"""SimHash groups against a direct computation over all pairs, on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from orderpulse.llm import simhash
from orderpulse.llm.components import smallest_reachable


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(links, ids):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def texts():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["É", "Straße", " x"]
    base = [" ".join(rnd.choices(words, k=rnd.choice([1, 3, 40, 400]))) for _ in range(60)]
    near = [b.replace(b.split()[0], "Other", 1) for b in base]
    return [None, "", " \n\t", "A b", "a B", *base, *near, *base[:9], "long " * 5000]


@pytest.mark.parametrize("shard_points, visitors", [(8, 1 << 18), (8, 5), (10_000, 5)])
def test_groups_equal_all_pairs(spark, monkeypatch, shard_points, visitors):
    monkeypatch.setattr(simhash, "SHARD_POINTS", shard_points)
    monkeypatch.setattr(simhash, "BLOCK_VISITORS", visitors)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 64)
    rows = list(enumerate(texts(), start=5))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(None, "x", 1)], "doc_id long, text string, code int")
    codes = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 12]
    want = plain_groups(links, codes)
    got = {r["id"]: (r["code"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(df, max_bits=12).collect()}
    assert got == {i: (codes[i], want[i]) for i in codes}
    assert len(set(want.values())) < len(want) - 20


def test_blocks_bound_the_visitors_and_keep_every_meeting():
    codes = np.random.default_rng(4).integers(0, 2**63, 5000).astype("uint64")
    shards, home, blocks = np.arange(5000) % 2, np.arange(5000) % 10 < 2, np.array([8, 1])
    rows, block = simhash.into_blocks(codes, shards, home, blocks)
    assert sorted(rows[~home[rows]]) == list(np.flatnonzero(~home))
    assert all(sorted(block[rows == r]) == list(range(blocks[shards[r]])) for r in np.flatnonzero(home))
    sizes = np.bincount(block[~home[rows] & (shards[rows] == 0)])
    assert len(sizes) == 8 and sizes.max() < 2 * sizes.mean()


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(7, 7)]
    random.Random(1).shuffle(links)
    want = plain_groups(links, range(301))
    got = {r["id"]: r["component_id"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in want.items() if c != i}
