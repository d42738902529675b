"""The trie of conversation openings against one built from all prefixes, on made-up conversations."""

import hashlib
import random

import pytest

from orderpulse.llm.prefix_trie import build_trie, ending_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain(turns, extra=()):
    """{(first id, depth): (parent's first id, members, children, leaves, saved words, ids that end here)}"""
    talks = {c: [] for c in extra}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows, key=lambda r: (r[0], r[1] or 0))) for c, rows in talks.items()}
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conv)
    out = {}
    for opening, convs in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        out[min(convs), len(opening)] = (
            min(members[opening[:-1]]) if opening else None, len(convs), sum(len(o) == len(opening) + 1 for o in below),
            sum(not any(p[:-1] == o for p in below if p) for o in below), sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o),
            sorted(c for c in convs if talks[c] == opening))
    return out


def made(seed, n):
    """Made-up turns; many conversations share their first ones."""
    rnd = random.Random(seed)
    rows = []
    for conv in rnd.sample(range(10 * n), n):
        for turn in range(rnd.randrange(1, 7)):
            text = "hello there you" if turn == 0 and rnd.random() < 0.6 else rnd.choice(["yes", "no no", "", None, "a b c", "well then"])
            rows.append((conv, None if turn == 0 and rnd.random() < 0.3 else turn, rnd.choice(["user", "user", None]), text, "x"))
    return rows


def read(spark, turns, extra=(), **options):
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id long") if extra else None
    nodes, ends = build_trie(spark.createDataFrame(turns, SCHEMA).repartition(3), ids, **options)
    digests = {bytes(r["node"]): r for r in ending_digests(ends).collect()}
    found = {}
    for r in nodes.collect():
        end = digests.pop(bytes(r["node"]), None)
        assert (r["first_id"], r["depth"]) not in found
        found[r["first_id"], r["depth"]] = (r["parent_first_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                                            end and end["ends_sha256"], end["n_ends"] if end else 0)
    assert not digests
    return found


def with_digests(want):
    text = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else None
    return {key: (*value[:5], text(value[5]), len(value[5])) for key, value in want.items()}


@pytest.mark.parametrize("seed, range_turns", [(1, 500_000), (2, 40), (3, 7)])
def test_equals_all_prefixes(spark, seed, range_turns):
    turns = made(seed, 120)
    extra = (5001, 5002, turns[0][0])
    assert read(spark, turns, extra, range_turns=range_turns) == with_digests(plain(turns, extra))


def test_one_conversation_repeated_very_often(spark):
    turns = [(c, t, "user", f"turn {t}", "x") for c in range(300) for t in range(3)] + [(7, 3, "user", "more", "x")]
    assert read(spark, turns, range_turns=10) == with_digests(plain(turns))


def test_long_conversation_and_odd_rows(spark):
    turns = [(1, t, "user", "word", "x") for t in range(3000)] + [(None, 1, "user", "lost", "x"), (2, None, None, None, None)]
    found = read(spark, turns, range_turns=100)
    assert len(found) == 3002 and found[1, 3000][:5] == (1, 1, 0, 1, 0) and found[2, 1][0] == 1


def test_same_words_in_role_and_text_are_different_turns(spark):
    assert len(read(spark, [(1, 1, "a", "b c", "x"), (2, 1, "a b", "c", "x")])) == 3


def test_empty_table(spark):
    assert read(spark, []) == {}
