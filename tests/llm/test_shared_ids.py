"""Rows without an id of their own are still documents of their own."""

from __future__ import annotations

import os
import random

import pytest

from feuillet.llm import mixing, quality_rules, repeated_passages


def prose(rnd: random.Random, n: int) -> str:
    # Made-up words, so that no passage occurs twice by chance.
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def test_no_byte_lost_without_a_repeat(spark):
    rnd = random.Random(2)
    alone = [prose(rnd, 40) for _ in range(1500)]
    passage = prose(rnd, 30)
    shared = [f"{prose(rnd, 5)} {passage} {prose(rnd, 5)}" for _ in range(1500)]
    docs = spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate(alone + shared)], "doc_id bigint, text string")
    removed = {}
    for r in repeated_passages.remove_repeats(docs).collect():
        removed[r.n_removed] = removed.get(r.n_removed, 0) + 1
        assert r.doc_id in (None, 7)
    assert removed[0] == 1501  # all that repeat nothing, and the first with the passage
    assert min(n for n in removed if n) >= len(passage)


def test_every_row_is_mixed_for_itself(spark, scratch):
    rows = [(i % 2 or None, f"{'word ' * (i % 7 + 1)}{i}", "a") for i in range(200)]
    path = os.path.join(scratch, "mixed-rows")
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(path)
    taken = mixing.repeat_documents(spark.read.parquet(path), budget=1.0, max_repeats=1.0)
    assert sorted(r.text for r in taken.collect()) == sorted(t for _, t, _ in rows)


def test_stages_keep_documents_that_share_an_id(spark, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rnd = random.Random(4)
    texts = [f"the {prose(rnd, 70)} and the end of it is a {prose(rnd, 30)}" for _ in range(40)]
    rows = [(None if i % 2 else 1, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + texts[:3])]
    path = os.path.join(scratch, "shared-ids")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(path)
    docs = spark.read.parquet(path)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch).write.parquet(f"{path}-{number}")
        docs = spark.read.parquet(f"{path}-{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.count() == (43 if number == 0 else 40), name
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
    name, last = corpus_pipeline.STAGES[4]
    assert last(spark, docs, scratch).count() == 40


def test_short_lists_and_other_languages_stay(spark):
    # A repeated line among few, and a text in a language without stop words here.
    words = [f"mot{i}x" for i in range(60)]
    rows = [("the " + " ".join(words) + "\nsame line of the list\nsame line of the list", "en"), (" ".join(words), "pl"), (" ".join(words), "en")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {0, 1}
