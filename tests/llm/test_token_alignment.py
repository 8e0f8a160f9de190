"""Token alignment against whole-text encodings and plain loops over byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feuillet.llm.token_alignment import align_tokens, document_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])

    def spans(tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, size in tokens:
            out.append((i, at, at + size))
            at += size
        return out

    letters = {}
    for code in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]:
        letters[chr(code)] = code
    for i, code in enumerate(c for c in range(256) if c not in letters.values()):
        letters[chr(256 + i)] = code
    rows, pairs = [], Counter()
    for text in texts:
        row = None
        if text:
            ours = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            theirs = []
            for i in b.encode(text):
                piece = b.id_to_piece(i)
                theirs.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(t for _, t in ours) == b"".join(t for _, t in theirs) == (" " + text).encode():
                x, y = (spans([(i, len(t)) for i, t in side]) for side in (ours, theirs))
                links = [(i, j) for i, s, e in x for j, s2, e2 in y if s < e2 and s2 < e]
                cuts = sorted({e for *_, e in x} & {e for *_, e in y})
                groups = [";".join("|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (x, y))
                                   for lo, hi in zip([0, *cuts], cuts))]
                row = len(x), len(y), len(cuts), links, groups[0]
                pairs.update(set(links))
        rows.append(row)
    best = defaultdict(int)
    for (i, _), n in pairs.items():
        best[i] = max(best[i], n)
    return [(0,) * 6 + ("",) if r is None else
            (*r[:3], len(r[3]), sum(pairs[p] == best[p[0]] for p in r[3]), sum(pairs[p] for p in r[3]),
             hashlib.sha256(r[4].encode()).hexdigest()) for r in rows]


@pytest.fixture(scope="module")
def mixed() -> list[str | None]:
    # Made-up texts: blanks of all kinds, special tokens as plain text, letters without a piece, the piece sign itself.
    rnd = random.Random(3)
    bits = ["the", "Token", " ", "  ", "\n", "\n ", "\t", "été", "漢字", "🙂", "<|endoftext|>", "<s>", "</s>", "<0x41>", "123", "...",
            " ", "un", "aaaa", "\x00", "\r\n", "é", "don't", "ß"]
    return [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a▁b", "x" * 300, "a" * 77 + " " + "a" * 76] + [
        "".join(rnd.choice(bits) + rnd.choice(["", " ", " "]) for _ in range(rnd.randrange(1, 30))) for _ in range(150)]


@pytest.mark.parametrize("frequent", [1 << 20, 40, 1])
def test_counts_links_and_groups(spark, mixed, texts, frequent):
    given = mixed + [t and t[:2000] for t in texts]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(given)], "doc_id bigint, text string, pair string")
    got = align_tokens(docs.repartition(5), *FILES, frequent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, *row) for i, row in enumerate(plain_alignment(given))]


def test_runs_of_blanks_are_tokens_of_their_own(spark):
    given = ["x  1", "a  b  2", "no.  漢", "1   2    3", "end  "]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id bigint, text string")
    got = align_tokens(docs, *FILES).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, *row) for i, row in enumerate(plain_alignment(given))]


def test_shared_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same text"), (1, "same text"), (1, "same text")], "doc_id bigint, text string")
    rows = align_tokens(docs, *FILES).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {3 * rows[0].n_links}
    assert align_tokens(docs.limit(0), *FILES).count() == 0
    assert align_tokens(docs.select("doc_id", F.lit(None).cast("string").alias("text")), *FILES).count() == 3


def test_whole_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").limit(60).collect()
    table = spark.createDataFrame(docs)
    got = align_tokens(table, *FILES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment([d.text for d in docs])
    assert document_alignment(spark, small).count() == spark.read.parquet(f"{small}/documents.parquet").count()
