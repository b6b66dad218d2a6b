"""Token ids against the tokenizer library, and back to the text.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken

from voxscreen.llm.byte_pairs import PARTS, RANKS_FILE, decode, encode, merge_bytes, read_ranks


def library():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return ranks, tiktoken.Encoding("own", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_library_and_decode(spark):
    dice, (_, whole) = random.Random(2), library()
    letters = "abcdefghijklmnéüß日本語한국어1234.,;:!?-_'   \n\t\x1c\x85 🙂\x00"
    texts = [None, "", " ", "<|endoftext|>", "it's I'LL", "a" * 5000, "é" * 33, "日本" * 600, "x y " * 100_000]
    texts += ["".join(dice.choice(letters) for _ in range(dice.randrange(80))) for _ in range(2000)]
    table = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    coded = table.select("doc_id", encode(table["text"]).alias("code"))
    found = {r.doc_id: r for r in coded.select("doc_id", "code", decode(coded["code"]).alias("back")).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].code, "<u4").tolist() == whole.encode_ordinary(text or "")
        assert bytes(found[i].back).decode() == (text or "")
    assert table.limit(0).select(encode(table["text"])).count() == 0


def test_merges_of_long_parts():
    """Parts too long for merging many at a time."""
    dice, (ranks, whole) = random.Random(4), library()
    for part in ("ab" * 40_000, "".join(dice.choice("abcdefgh") for _ in range(60_000)), "z" * 33):
        assert merge_bytes(part.encode(), ranks, max(map(len, ranks))) == whole.encode_ordinary(part)
