"""Sharded searches against brute force, on small made-up rows."""

import numpy as np
import pytest

from orderpulse.llm.hamming_topk import nearest_codes, sign_code
from orderpulse.llm.vantage_knn import nearest_vectors


def vectors(n=300, width=8):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(rng.normal(size=(n, width)).astype("float32"))]
    for i in range(40, 120):  # a large group of equal vectors: ties
        rows[i] = (i, rows[40][1], "x")
    odd = [(900, None, "x"), (901, [0.0] * width, "x"), (902, [float("nan")] * width, "x"), (903, [1.0], "x"),
           (904, [None] * width, "x"), (None, rows[0][1], "x"), rows[7], (905, [], None)]
    return rows, odd


SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k, measure):
    out = []
    for q, a in queries:
        near = sorted((measure(a, b), i) for i, b in rows if i != q)[:k]
        out += [(q, r + 1, i, d) for r, (d, i) in enumerate(near)]
    return out


@pytest.mark.parametrize("shard_rows", [50, 10_000])
def test_vectors_equal_brute_force(spark, shard_rows):
    rows, odd = vectors()
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = nearest_vectors(df, df.where("vec_id % 10 = 0"), "vec_id", "embedding", 10, 1.0, shard_rows).collect()
    known = [(i, np.array(v)) for i, v, _ in rows]
    want = brute(known, known[::10], 10, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())))
    got = sorted((g["query_id"], g["rank"], g["match_id"], g["score"]) for g in got)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want])


def test_relaxed_pruning_keeps_most_neighbours(spark):
    df = spark.createDataFrame(vectors(2000)[0], SCHEMA)
    pairs = [{(r["query_id"], r["match_id"]) for r in nearest_vectors(df, df.where("vec_id % 20 = 0"), "vec_id", "embedding", 10, f).collect()}
             for f in (1.0, 1.3)]
    assert len(pairs[0] & pairs[1]) >= 0.9 * len(pairs[0])


@pytest.mark.parametrize("shard_rows", [60, 10_000])
def test_codes_equal_brute_force(spark, shard_rows):
    rng = np.random.default_rng(2)
    codes = [(i, int(c)) for i, c in enumerate(rng.integers(-2**63, 2**63 - 1, 200))]
    codes += [(200 + i, codes[0][1] ^ (1 << (i % 9))) for i in range(60)] + [(300 + i, -1) for i in range(50)]
    df = spark.createDataFrame([*codes, (None, 5), (999, None)], "id long, code long")
    got = nearest_codes(df, df.where("id % 10 = 0"), "id", "code", 12, shard_rows).collect()
    want = brute(codes, [c for c in codes if c[0] % 10 == 0], 12, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count())
    assert sorted((g["query_id"], g["rank"], g["match_id"], g["score"]) for g in got) == want


def test_empty_and_tiny_tables(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], "x")], SCHEMA)
    for rows in (df, df.limit(0)):
        assert nearest_vectors(rows, df, "vec_id", "embedding").count() == 0
        coded = rows.select("vec_id", sign_code(rows["embedding"]).alias("code"))
        assert nearest_codes(coded, coded, "vec_id", "code").count() == 0


def test_sign_code_bits(spark):
    df = spark.createDataFrame([([1.0, -1.0, 2.0],), ([1.0] * 64,)], "v array<float>")
    assert [r[0] for r in df.select(sign_code(df["v"])).collect()] == [5, -1]
