"""Byte-level BPE by a transducer against the tiktoken library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from feuillet.llm import byte_bpe

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken")]


def library(bpe: byte_bpe.ByteBpe) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=bpe.transducer.ranks, special_tokens={})


@pytest.fixture(scope="module", params=FILES, ids=["many languages", "english"])
def bpe(request) -> byte_bpe.ByteBpe:
    return byte_bpe.load_tokenizer(request.param)


def odd_texts() -> list[str]:
    # Made-up strings from small alphabets, so that tokens overlap in many ways.
    rnd = random.Random(5)
    pools = ["ab c\n  \t'sde", "aaab", "éèß ñ日本語中文한국", "0123 .,;:!?'\"()[] ", "\x1c\x1d\x85\xa0　  ab", " th e in g er an re ion", "the"]
    return ["", " ", "a" * 5000 + "ab" * 3000, "<|endoftext|>"] + [
        "".join(rnd.choice(pool) for _ in range(rnd.randint(0, 60))) for _ in range(1500) for pool in pools]


def test_ids_equal_the_library(bpe):
    reference = library(bpe)
    for text in odd_texts():
        ids = bpe.encode(text)
        assert ids.tolist() == reference.encode_ordinary(text), repr(text[:80])
        assert "".join(bpe.decode(ids)) == text


def test_results_stay_the_same_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_STATES", 10)
    bpe = byte_bpe.ByteBpe(FILES[0])
    bpe.known.room = 1000
    reference = library(bpe)
    assert all(bpe.encode(t).tolist() == reference.encode_ordinary(t) for t in odd_texts()[:600])
    assert len(bpe.transducer.states) <= 10


def test_characters_spread_over_blocks(bpe, monkeypatch):
    monkeypatch.setattr(byte_bpe, "DECODED_AT_ONCE", 1)
    ids = bpe.encode("🙂 日本語 é")
    assert "".join(bpe.decode(ids)) == "🙂 日本語 é"
    assert "".join(bpe.decode(np.append(ids, bpe.transducer.ranks[b"\xf0"]))).endswith("é�")


def test_rows_of_a_table(spark, documents):
    bpe = byte_bpe.load_tokenizer(FILES[0])
    reference = library(bpe)
    got = {r.doc_id: r for r in byte_bpe.encode_documents(documents, FILES[0]).collect()}
    assert len(got) == documents.count()
    for row in documents.collect():
        ids = reference.encode_ordinary(row.text or "")
        mine = got[row.doc_id]
        assert (mine.n_tokens, mine.ids, mine.decoded) == (len(ids), ids, row.text or "")
        assert mine.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert mine.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(documents.limit(0), FILES[0]).count() == 0
