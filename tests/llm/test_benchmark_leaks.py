"""Test items found in texts, against a comparison of all word windows, on made-up texts."""

import random
import re

import pytest

from orderpulse.llm import benchmark_leaks
from orderpulse.llm.benchmark_leaks import SuffixAutomaton, find_leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, window):
    """(n_words, n_hit, items) of each text."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                owners = windows.get(tuple(words[i:i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    found |= owners
        out.append((len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def made(seed):
    rnd = random.Random(seed)
    vocab = ["the", "Cat", "sat", "été", "ON", "7", "中文", "b"]
    line = lambda n: "".join(rnd.choice(vocab) + rnd.choice([" ", ", ", "\n", "-", " \x00"]) for _ in range(n))
    items = [(i, line(rnd.randrange(0, 14))) for i in range(25)] + [(3, line(9)), (None, line(12)), (90, None), (91, " ?! "), (92, "the"), (93, line(60))]
    items += [items[0], items[5]]
    texts = [None, "", " .,", line(3000)] + [line(rnd.randrange(1, 80)) for _ in range(40)]
    texts += [line(5) + (text or "") + line(5) for _, text in items]
    return texts, items


@pytest.mark.parametrize("seed, window, keep_short", [(1, 4, False), (2, 5, True), (3, 3, True), (4, 6, False)])
def test_equals_all_windows(spark, seed, window, keep_short):
    texts, items = made(seed)
    if not keep_short:
        items = [(i, t) for i, t in items if len(words_of(t)) != 1]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), window=window, max_share=1)
    got = {r["id"]: r for r in found.collect()}
    want = plain(texts, items, window)
    assert len(got) == len(texts)
    for i, expected in enumerate(want):
        row = got[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == expected
        if row["n_hit"]:
            whole = texts[i].encode()
            assert len(words_of(" ".join(whole[s["start"]:s["end"]].decode() for s in row["spans"]))) == row["n_hit"]
            assert len(words_of(row["kept"])) == row["n_words"] - row["n_hit"]
        else:
            assert row["kept"] is None
    assert any(w[1] == 0 < w[0] for w in want) or keep_short


def test_many_small_automata_find_the_same(spark, monkeypatch):
    texts, items = made(7)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(benchmark_leaks, "AUTOMATON_BYTES", 600)
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_leaks(docs, table, window=5).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, items, 5)


def test_long_items_are_cut_without_losing_windows():
    rnd = random.Random(2)
    words = [str(rnd.randrange(50)).encode() for _ in range(400)]
    automaton = SuffixAutomaton([("a", b" ".join(words[i:i + 104]), False) for i in range(0, 396, 100)], 5)
    assert automaton.matches(b"x " + b" ".join(words[90:120]))[0][0] == 1
    assert benchmark_leaks.merged(automaton.matches(b" ".join(words))[0]) == [(0, 400)]


def test_mostly_leaked_texts_go_and_empty_tables_work(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id int, text string")
    docs = spark.createDataFrame([(None, "so: One two three four five six seven eight nine TEN!"), (2, "a b")], "doc_id long, text string")
    rows = {r["id"]: r for r in find_leaks(docs, items).collect()}
    assert rows[None]["kept"] == "" and rows[None]["n_hit"] == 10 and rows[2]["kept"] is None
    assert find_leaks(docs, items.limit(0)).where("n_hit = 0").count() == 2
    assert find_leaks(docs.limit(0), items).count() == 0
