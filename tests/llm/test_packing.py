"""Best-fit packing: every rule holds, and small cases equal a plain search over all bins; rows are made up."""

import random
from collections import Counter

from orderpulse.llm.packing import Bins, pack_documents, pack_texts


def test_bins_equal_a_plain_search():
    rnd = random.Random(1)
    bins, plain = Bins(50, 2), []
    for _ in range(800):
        length, source, cluster = rnd.randrange(0, 51), rnd.choice([-1, 0, 2, 4]), rnd.choice([-1, *range(6, 30)])
        fits = [b for b in plain if b["room"] >= length and (source < 0 or b["sources"][source] < 2) and (cluster < 0 or cluster not in b["clusters"])]
        tightest = min((b["room"] for b in fits), default=None)
        at = bins.put(length, source, cluster)
        if tightest is None:
            assert at == len(plain)
            plain.append({"room": 50, "sources": Counter(), "clusters": set()})
        assert plain[at]["room"] == (50 if tightest is None else tightest)
        plain[at]["room"] -= length
        plain[at]["sources"][source] += 1
        plain[at]["clusters"].add(cluster)


def test_all_documents_are_placed_whole(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([0, 3, 40, 99, 100, 101, 777]), "hot" if rnd.random() < 0.5 else f"s{i % 7}", str(i % 200)) for i in range(1000)]
    rows += [(2000, None, None, None), (2001, 250, None, None), (2002, 5, None, None), (2002, 5, None, None)]
    df = spark.createDataFrame([*rows, (None, 5, "x", "y")], "id long, length long, source string, cluster string")
    got = pack_documents(df, "id", "length", "source", "cluster", capacity=100, shard_rows=300).collect()
    placed = Counter()
    for r in got:
        placed[r["id"]] += r["length"]
    assert placed == Counter({i: (n or 0) * (2 if i == 2002 else 1) for i, n, _, _ in rows} | {None: 5})
    known = {i: (s, c) for i, _, s, c in rows} | {None: ("x", "y")}
    bins = {}
    for r in got:
        bins.setdefault(r["bin_id"], []).append(r)
    for inside in bins.values():
        assert sum(r["length"] for r in inside) <= 100
        assert sorted(r["place"] for r in inside) == list(range(len(inside)))
        real = [known[r["id"]] for r in inside if r["length"]]
        assert max(Counter(s for s, _ in real if s).values(), default=0) <= 4
        assert max(Counter(c for _, c in real if c).values(), default=0) <= 1


def test_packed_parts_join_to_the_texts(spark):
    rnd = random.Random(3)
    text = lambda n: rnd.choice(["", " \n"]) + "".join(rnd.choice(["é", "word", "x,y"]) + rnd.choice([" ", "\n\n", "\t "]) for _ in range(n))
    rows = [(i, text(rnd.choice([1, 9, 10, 11, 95])), "s", 1) for i in range(200)]
    rows += [(300, "", "s", 1), (301, None, None, 1), (302, " \n ", "s", 1), (None, text(25), "s", 1), (303, "w " * 50_000, "s", 1)]
    got = pack_texts(spark.createDataFrame(rows, "doc_id long, text string, source string, length int"), capacity=10, shard_rows=60).collect()
    parts, bins = {}, Counter()
    for r in sorted(got, key=lambda r: r["part"]):
        assert r["length"] == len((r["text"] or "").split()) and r["offset"] == 10 * r["part"]
        parts.setdefault(r["id"], []).append(r["text"])
        bins[r["bin_id"]] += r["length"]
    assert {i: None if p == [None] else "".join(p) for i, p in parts.items()} == {r[0]: r[1] for r in rows}
    assert max(bins.values()) <= 10


def test_empty_table(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    df = spark.createDataFrame([], "id long, length long, source string, cluster string")
    assert pack_documents(df, "id", "length", "source", "cluster").count() == 0
