"""Token ids agree with the tokenizer library's for whole texts."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from voxscreen.llm.packing import TextIds, pack_documents


def test_ids_of_odd_texts():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", "a  b", "x\n\n y ", "hi<|endoftext|>there", "it's I'LL 12３4 ½  x y", "\r\n\t a", "日本語 テスト é", "ends ", " starts"]
    for text, ids in zip(texts, TextIds(os.path.join(folder, "byte_bpe_50k.tiktoken"))(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_token_has_a_place(spark):
    docs = spark.createDataFrame([(1, "word " * 3000), (2, None), (2, None), (None, "x")], "doc_id long, text string")
    rows = pack_documents(docs).collect()
    assert sorted((str(r.id), r.piece) for r in rows) == sorted([("1", 0), ("1", 1), ("1", 2), ("2", 0), ("2", 0), ("None", 0)])
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack_documents(docs.limit(0)).count() == 0
