"""The additive quality model: held-out accuracy, interactions and odd rows, on made-up texts."""

import random
import zlib

import numpy as np

from orderpulse.llm import quality

WORDS = "the of and river stone walks under light morning paper slowly against winter house".split()


def rows(n=600):
    rnd = random.Random(4)
    out = []
    for i in range(n):
        words = rnd.choices(WORDS, k=rnd.randrange(20, 300))
        good = rnd.random() < 0.6
        text = " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)
        out.append((i, text, int(good)))
    return out


def test_held_out_accuracy_and_odd_rows(spark):
    data = rows()
    odd = [(9001, None, 1), (9002, "", 1), (9003, "word " * 100_000, 1), (None, "Some text.", 1)]
    docs = spark.createDataFrame([(t, i, "x") for i, t, _ in data + odd], "text string, doc_id long, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in data] + [(5, None), (None, 1), (7, data[7][2])], "doc_id long, quality int")
    got = {r["id"]: r for r in quality.quality_scores(docs, labels).collect()}
    assert len(got) == len(data) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    kept_back = [(i, q) for i, _, q in data if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, _ in data)
    assert np.mean([(got[i]["score"] >= 0.7) == bool(q) for i, q in kept_back]) > 0.97


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality.quality_scores(docs, none).collect()] == [0.5]
    assert quality.quality_scores(docs.limit(0), none).count() == 0


def test_pair_tables_learn_an_interaction():
    rng = np.random.default_rng(1)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.fit(values[:3000], labels[:3000])
    assert np.mean((model.score(values[3000:]) > 0.5) == labels[3000:]) > 0.9
