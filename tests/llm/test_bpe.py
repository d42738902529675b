"""Encoding against the tokenizer library, on small made-up texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderpulse.llm.bpe import WordBpe, encode_texts
from orderpulse.llm.lexicon import Lexicon, compile_lexicon

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def texts():
    rnd = random.Random(5)
    letters = "aabcdeéïßΣσİǅ中한글०٣½ \t\n\x1c\x85  '!?#*-_€😀👩‍💻́͸\x00"
    made = ["".join(rnd.choices(letters, k=rnd.randrange(1, 80))) for _ in range(400)]
    return [None, "", "  \n ", "It's we'll THEY'RE o'clock", "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|endoftext", "x" * 5000,
            "!?" * 3000, "é " * 500, *made, "the cat sat " * 2000, "ΑΣ ΟΔΟΣ", *["same words again"] * 5]


@pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")
@pytest.mark.parametrize("lexicon_words", [0, 200])
def test_ids_and_decoded_text_equal_the_library(spark, lexicon_words):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, ids string").repartition(3)
    with open(FILE, encoding="utf-8") as file:
        got = {r["id"]: r for r in encode_texts(df, file.read(), lexicon_words=lexicon_words).collect()}
    library = Tokenizer.from_file(FILE)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], dtype="<u4").tolist() == ids, repr(text)[:80]
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert len(got) == len(rows)


@pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")
def test_empty_table(spark):
    with open(FILE, encoding="utf-8") as file:
        assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), file.read()).count() == 0


def test_long_and_short_merges_agree():
    if os.path.exists(FILE):
        with open(FILE, encoding="utf-8") as file:
            bpe = WordBpe(file.read())
        rnd = random.Random(1)
        for _ in range(200):
            piece = "".join(rnd.choices("aenrst", k=rnd.randrange(1, 60))).encode()
            ids = [*map(bpe.inner.__getitem__, piece[:-1]), bpe.last[piece[-1]]]
            assert bpe.merge([piece]) == [bpe._merge_long(ids)]


def test_lexicon_finds_its_words_only():
    rnd = random.Random(2)
    words = {"".join(rnd.choices("abc", k=rnd.randrange(1, 7))).encode() for _ in range(300)}
    entries = {w: np.arange(len(w), dtype="int32").tobytes() + bytes([w[0], 0, 0, 0]) for w in words}
    lexicon = Lexicon(compile_lexicon(entries))
    asked = sorted(words) + [w + b"a" for w in words] + [b"", b"zz", b"\xff"]
    assert lexicon.find(asked) == [entries.get(w) for w in asked]
    assert len(lexicon.keys) < len({w[:i] for w in words for i in range(1, 8)})  # endings are shared
    assert Lexicon(compile_lexicon({})).find([b"a"]) == [None]
