"""Token alignment against a plain walk over both tokenizers' tokens, on small made-up texts."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderpulse.llm import token_alignment
from orderpulse.llm.bpe import byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "piece_bpe_32k.model")), reason="no tokenizer files")


def sources():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def texts():
    rnd = random.Random(3)
    letters = "aabcdeéïß中한३½ \t\n  '!_😀\x00"
    made = ["".join(rnd.choices(letters, k=rnd.randrange(1, 60))) for _ in range(150)]
    return [None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "the cat " * 3000, "a<|endoftext|>b </s>", "under▁score",
            " " * 12000 + "x", "unbelievable tokenization, naïvely", "ends in a space ", "in two  ", "\n a \n b\n", *made]


def plain(rows, bpe_json, model):
    """The same result, one token at a time."""
    a_tool, b_tool = Tokenizer.from_str(bpe_json), sentencepiece.SentencePieceProcessor(model_proto=model)
    a_tool.encode_special_tokens = True
    back = {c: b for b, c in enumerate(byte_letters())}
    docs = []
    for text in rows:
        whole = (" " + text).encode() if text else b""
        a = [(i, bytes(back[c] for c in a_tool.id_to_token(i))) for i in a_tool.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_tool.is_byte(i) else p.replace("▁", " ").encode())
             for i in (b_tool.encode(text) if text else []) for p in [b_tool.id_to_piece(i)]]
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        docs.append(spans)
    links = []
    for a, b in docs:
        found, first = [], 0
        for i, s, e in a:
            while first < len(b) and b[first][2] <= s:
                first += 1
            at = first
            while at < len(b) and b[at][1] < e:
                found.append((i, b[at][0]))
                at += 1
        links.append(found)
    counts = Counter(pair for found in links for pair in set(found))
    top = {}
    for (i, _), n in counts.items():
        top[i] = max(n, top.get(i, 0))
    out = []
    for (a, b), found in zip(docs, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [(",".join(str(i) for i, _, e in a if last < e <= cut), ",".join(str(i) for i, _, e in b if last < e <= cut))
                  for last, cut in zip([0, *cuts], cuts)] if len(cuts) < 500 else None
        out.append((len(a), len(b), len(cuts), len(found), sum(counts[p] == top[p[0]] for p in found), sum(counts[p] for p in found),
                    groups if groups is None else ";".join("|".join(g) for g in groups)))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_equals_a_walk_over_the_tokens(spark, block_bytes):
    rows, (bpe_json, model) = texts(), sources()
    df = spark.createDataFrame([(t, i, "x") for i, t in enumerate(rows)], "text string, doc_id long, groups string").repartition(3)
    found = token_alignment.align_tokenizers(df, bpe_json, model, block_bytes=block_bytes)
    got = {r["id"]: tuple(r)[1:] for r in found.collect()}
    want = plain(rows, bpe_json, model)
    assert len(got) == len(rows)
    for i, expected in enumerate(want):
        assert got[i][:6] == expected[:6], (i, rows[i] and rows[i][:50])
        assert expected[6] is None or got[i][6] == expected[6]
    assert sum(w[0] == 0 for w in want) < 6


def test_empty_table_and_missing_ids(spark):
    bpe_json, model = sources()
    schema = "doc_id long, text string"
    assert token_alignment.align_tokenizers(spark.createDataFrame([], schema), bpe_json, model).count() == 0
    twice = token_alignment.align_tokenizers(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], schema), bpe_json, model).collect()
    assert sorted((r["id"] or 0, r["count_sum"]) for r in twice) == [(0, 6), (1, 6), (1, 6)]
    assert token_alignment.align_tokenizers(spark.createDataFrame([(7, None), (8, "")], schema), bpe_json, model).where("n_a = 0 and groups = ''").count() == 2
