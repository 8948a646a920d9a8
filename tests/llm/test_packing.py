"""Packing and the whole pipeline, as exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from funnelkit.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_join_to_the_tokens_of_every_document(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = [None, "", "It's ÉTÉ, x² été's  ok\n\nÀ", "word " * 9000, "naïve ǅ Σας 漢字 é", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", *["same text"] * 3]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    pieces = packing.packed(docs, tokenizer).orderBy("id", "start").collect()
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.id == i]
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(p.ids for p in own) == ids.tobytes()
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(ids) for p in own)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert [n for _, n in sorted(ends.items())][:-1] == [4096] * (len(ends) - 1)
    assert packing.packed(docs.limit(0), tokenizer).count() == 0


def test_sequences_hold_the_target_shares(spark, tokenizer):
    rows = [(i, "word " * 500, "large" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    small = {}
    for p in packing.packed(docs, tokenizer).collect():
        if p.id % 4 == 0:
            small[p.sequence_id] = small.get(p.sequence_id, 0) + p.length
    assert all(4096 / 4 - 501 <= n <= 4096 / 4 + 501 for s, n in small.items() if s < 48)
