"""Each corpus operator against a plain reading of what it promises."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from feuillet.llm import (bpe, components, language_model, mixing, near_duplicates, quality_rules, repeated_passages,
                          similar_vectors, site_quality, token_files, url_filter)

WORD = re.compile("[^\x20\x09-\x0D]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_id(df, key="doc_id") -> dict:
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def texts_of(df) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def smallest_reachable(ids, linked) -> dict:
    """Component of each id by repeated passes over all pairs."""
    comp = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if comp[b] < comp[a] and linked(a, b):
                    comp[a], changed = comp[b], True
    return comp


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, size, percent):
    sets = {}
    for i, text in texts_of(documents).items():
        w = WORD.findall(text.translate(SMALL))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    want = smallest_reachable(list(sets), linked)
    got = by_id(near_duplicates.near_duplicates(documents, size, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == \
        {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_large_nodes_branch_and_large_bunches_meet_in_blocks(spark, monkeypatch, documents):
    want = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents).collect()}
    monkeypatch.setattr(near_duplicates, "SMALL", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents).collect()} == want


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 9), (9, 7)], "a bigint, b bigint")
    got = {r.id: r.component for r in components.components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, 9: 7}


def test_mix_meets_targets(documents, spark):
    rows = [(i, f"s{i % 5}", 1 + i * i % 50) for i in range(2000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size int")).collect()
    total = sum(r[2] for r in rows)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        mine = [r for r in got if r.source == source]
        assert target <= 2 * mine[0].source_size == 2 * sum(r["size"] for r in mine)
        assert abs(sum(r.copies * r["size"] for r in mine) - target) < 0.02 * target + 50
        assert max(r.copies for r in mine) <= 2
    # Sources in order weigh 5, 2, 1, 5, 2; the heavy ones are full and the rest share what is left by weight.
    assert targets["s1"] == pytest.approx(min(2 * [r for r in got if r.source == "s1"][0].source_size, 2 * targets["s2"]))
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id bigint, source string, size int")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_mix_of_odd_rows(documents, spark):
    got = mixing.mix_sources(documents)
    assert got.count() == documents.count()
    assert mixing.mix_sources(documents.limit(0)).count() == 0
    assert set(mixing.repeat_documents(documents).columns) == set(documents.columns)


def test_quality_counts(documents):
    got = by_id(quality_rules.judge_quality(documents))
    for i, text in texts_of(documents).items():
        w = WORD.findall(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(w) < 50 or 100 * len(inside) > 50 * len(w)), repr(text[:50])
        assert not (r.kept and r.base_failed)
    kept = {i for i, r in got.items() if r.kept}
    assert {r.doc_id for r in quality_rules.keep_good(documents).collect()} == kept


def test_repeated_windows_with_nearly_equal_hashes(spark):
    """Two windows whose hashes share their upper 38 bits take turns in the text."""
    x, y = spark.range(3_000_000).selectExpr("id", "shiftright(xxhash64('a', 'b', string(id)), 26) AS top").groupBy("top") \
        .agg(F.min("id"), F.max("id"), F.count("*").alias("n")).where("n > 1").first()[1:3]
    text = f"a b {x} c d a b {y} e f a b {x} g h a b {y}"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert quality_rules.measure(docs).first().n_repeat_words == 12


def test_repeated_passages_equal_a_scan_of_all_strings(documents, monkeypatch):
    def check():
        got, seen = by_id(repeated_passages.remove_repeats(documents)), set()
        for i, text in sorted(texts_of(documents).items()):
            data = text.encode()
            gone = bytearray(len(data))
            for p in range(len(data) - 99):
                if data[p:p + 100] in seen:
                    gone[p:p + 100] = b"\1" * 100
                seen.add(data[p:p + 100])
            kept = bytes(x for x, g in zip(data, gone) if not g)
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
                len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()), repr(text[:50])
    check()
    monkeypatch.setattr(repeated_passages, "CROWD", 1)
    check()


def test_a_passage_shared_by_many_is_compared_in_no_single_place(spark, monkeypatch):
    rng, compare = np.random.default_rng(3), repeated_passages._compare_strings
    prose = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passage = prose(160)
    docs = spark.createDataFrame([(i, prose(200) + passage + prose(200)) for i in range(60)], "doc_id bigint, text string")

    def watched(batches):
        sizes = Counter()
        def counted():
            for batch in batches:
                sizes.update(batch.column("group").to_pylist())
                assert max(sizes.values(), default=0) <= 20
                yield batch
        return compare(counted())
    monkeypatch.setattr(repeated_passages, "CROWD", 20)
    monkeypatch.setattr(repeated_passages, "_compare_strings", watched)
    got = by_id(repeated_passages.remove_repeats(docs))
    assert got[0].n_removed == 0 and all(160 <= got[i].n_removed < 170 for i in range(1, 60))


def test_a_crowd_takes_few_rows_however_many_strings_it_shares():
    rng, n, passage = np.random.default_rng(5), 300, bytes(range(60, 200))
    noise = lambda: bytes(rng.integers(0, 256, 18, dtype=np.uint8))
    texts = [noise() + passage + noise() for _ in range(n)]
    rows = [(7, i, 500, 76, text) for i, text in enumerate(texts)]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    parted = list(repeated_passages._part_crowds([pa.RecordBatch.from_arrays(columns, ["group", "doc", "at", "before", "bytes"])]))
    gone, made = {i: set() for i in range(n)}, []
    while parted:
        rows = pa.Table.from_batches(parted)
        made.append(len(rows))
        order = [(c, "ascending") for c in ("group", "whole", "doc", "at")]
        parted = []
        for batch in repeated_passages._settle_groups(20)(rows.sort_by(order).to_batches(max_chunksize=70)):
            for r in batch.filter(pc.greater(batch.column("stop"), 0)).to_pylist():
                gone[r["doc"]].update(range(r["at"], r["stop"]))
            left = batch.filter(pc.equal(batch.column("stop"), 0))
            parted += [left] if len(left) else []
    seen = set()
    for i, text in enumerate(texts):
        strings = [(k, text[k:k + 100]) for k in range(77)]
        assert gone[i] == {500 - 76 + k + x for k, string in strings if (k, string) in seen for x in range(100)}
        seen.update(strings)
    assert len(gone[n - 1]) >= len(passage)
    assert max(made) <= 8 * n and len(made) <= 4


def test_scores_and_base(documents):
    texts = texts_of(documents)
    tokens = {i: WORD.findall(t.translate(SMALL)) + [None] for i, t in texts.items()}
    training = {i for i in texts if i % 3}
    counts = Counter(w for i in training for w in tokens[i])
    total = sum(counts.values())
    got = by_id(language_model.score_texts(documents, F.expr("doc_id % 3 <> 0")))
    for i, w in tokens.items():
        base = sum(math.log10((counts[x] + .1) / (total + .1 * (len(counts) + 1))) for x in w)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert got[i].base_score == pytest.approx(base)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    assert {r.score for r in language_model.score_texts(documents, F.lit(False)).collect()} == {0.0}


def back_off(texts: list[list]):
    """Probability of a word after a sequence, read off the definition."""
    counts = Counter()
    for w in texts:
        w = ["begin", *w]
        counts.update(tuple(w[k:k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    words = [k[0] for k in counts if len(k) == 1 and k != ("begin",)]
    total = sum(counts[w,] for w in words)

    def probability(state, word):
        if not state:
            return (counts[word,] + .1) / (total + .1 * (len(words) + 1))
        seen, shorter = counts[state], probability(state[1:], word)
        if not seen:
            return shorter
        trust = (seen - 1) / (seen - 1 + language_model.TRUST)
        return trust * counts[*state, word] / seen + (1 - trust) * shorter
    return probability, words


@pytest.mark.parametrize("part,span,run", [(1 << 21, 1 << 20, 256), (300, 500, 3)])
def test_scores_equal_the_definition(documents, monkeypatch, part, span, run):
    """Also where texts are walked in short runs, and sequences counted in many parts and ranges."""
    monkeypatch.setattr(language_model, "PART_TOKENS", part)
    monkeypatch.setattr(language_model, "RANGE_TOKENS", span)
    monkeypatch.setattr(language_model, "RUN", run)
    tokens = {i: WORD.findall(t.translate(SMALL)) + [None] for i, t in texts_of(documents).items()}
    probability, words = back_off([w for i, w in tokens.items() if i % 3])
    for state in ((), ("begin",), ("a",), ("a", "b"), ("begin", "a")):
        assert sum(probability(state, w) for w in words) == pytest.approx(1, abs=.03)  # the rest is for unseen words
    got = by_id(language_model.score_texts(documents.repartition(7), F.expr("doc_id % 3 <> 0")))
    for i, w in tokens.items():
        line = ["begin", *w]
        want = sum(math.log10(probability(tuple(line[max(0, k - 2):k]), line[k])) for k in range(1, len(line)))
        assert got[i].score == pytest.approx(want), i


def test_sequences_seen_twice_are_known_in_a_large_corpus(spark):
    """The words stand side by side in two of many texts, far below any fixed share of the tokens."""
    filler = spark.range(10, 2010).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 400), i -> concat('w', (id * 7 + i * i) % 997))) AS text")
    pair = spark.createDataFrame([(1, "left right"), (2, "left right")], "doc_id bigint, text string")
    texts = filler.union(pair)
    got = by_id(language_model.score_texts(texts.repartition(4), F.lit(True)))
    probability, _ = back_off([t.split() + [None] for t in texts_of(texts).values()])
    want = [probability(("begin",), "left"), probability(("begin", "left"), "right"), probability(("left", "right"), None)]
    for i in (1, 2):
        assert got[i].score == pytest.approx(sum(map(math.log10, want)))
        assert got[i].score - got[i].base_score > 6


def test_unlearned_score_forgets_the_text_itself(spark):
    """Of two training texts, the one that nothing else resembles loses what it gained by being learned."""
    rows = [(i, "one two three four five") for i in range(30)] + [(50, "six seven eight nine ten"), (60, "one two three nine ten")]
    got = by_id(language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.expr("doc_id < 60")))
    assert got[60].unlearned_score == got[60].score
    assert got[50].unlearned_score < got[50].score - 1
    assert got[0].unlearned_score == pytest.approx(got[0].score, abs=.2)


def test_sequence_counts_do_not_depend_on_parts(spark):
    """A pair that each part holds once, among very many other words, counts in full."""
    filler = "concat_ws(' ', transform(sequence(1, 1700000), i -> 'w')) || ' left right'"
    texts = spark.range(0, 3, 1, 3).selectExpr("id AS doc_id", f"{filler} AS text")
    short = spark.createDataFrame([(9, "left right")], "doc_id bigint, text string")
    got = by_id(language_model.score_texts(texts.union(short), F.expr("doc_id < 9")))[9]
    probability, _ = back_off([["w"] * 1700000 + ["left", "right", None]] * 3)
    want = [probability(("begin",), "left"), probability(("begin", "left"), "right"), probability(("left", "right"), None)]
    assert got.score == pytest.approx(sum(map(math.log10, want)))


def test_vectors_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(6, 24))
    rows = [(i, [float(x) for x in centre[i % 6] + rng.normal(size=24) * (.02, .13, .2)[i % 3]], i % 2) for i in range(300)]
    rows += [(400 + i, rows[3][1], 1) for i in range(5)] + [(500, None, 0), (501, [0.0] * 24, 0), (502, [float("nan")] * 24, 0),
             (503, rows[0][1], None), (504, [], 1), (505, [1.0, 2.0], 1), (506, [2.0, 4.0], 1), (507, [None, 1.0], 1)]
    good = {i: (np.array(v) / np.linalg.norm(v), l) for i, v, l in rows
            if v and l is not None and None not in v and np.isfinite(v).all() and any(v)}
    linked = lambda a, b: a in good and b in good and good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0]) \
        and good[a][0] @ good[b][0] >= .98
    comp = smallest_reachable([r[0] for r in rows], linked)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    for block in (1024, 7):
        monkeypatch.setattr(similar_vectors, "BLOCK", block)
        got = by_id(similar_vectors.link_vectors(df), "vec_id")
        for i, *_ in rows:
            assert (got[i].n_links, got[i].component_id) == (sum(linked(i, r[0]) for r in rows if r[0] != i), comp[i]), i


def test_token_file_round_trip(documents, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(documents, file, str(tmp_path / "tokens"))
    got, start, tokenizer = by_id(token_files.read_tokens(documents.sparkSession, str(tmp_path / "tokens"))), 0, Tokenizer.from_file(file)
    for i, text in sorted(texts_of(documents).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].ids, got[i].ids_crc32) == (start, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2 ** min(i, 50) for i in range(60)])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.LONGEST and sum(2.0 ** -int(n) for n in lengths) == 1
    assert token_files.code_lengths(np.array([5, 1, 1, 0, 2])).tolist() == [1, 3, 3, 0, 2]


def test_speculative_bpe_equals_the_library(documents):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(file), texts_of(documents)
    got = by_id(bpe.encode_documents(documents, file))
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (got[i].ids, got[i].decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    odd = ["<|endoftext|>a<|startoftext|>", "ΑΣ ΣΑΣ", "it's\x1cI'LL", "ﬁ é", "a" * 500]
    model = bpe.SpeculativeBpe(file)
    assert list(model.encode(odd)) == [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]


def test_url_rules_and_model(spark):
    urls = {1: "http://A.Example.NET/en/x", 2: "https://a.net/de", 3: "ftp://example.com/de/?q=/", 4: "http://b.org/fr/1#x",
            5: "http://notexample.com/de/1", 6: None, 7: "no scheme", 8: "http://x.net", 9: "http://x.net?a=/en/"}
    got = by_id(url_filter.judge_urls(spark.createDataFrame(list(urls.items()), "page_id bigint, url string")), "page_id")
    assert [got[i].rule for i in range(1, 10)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", *[None] * 5]
    assert (got[1].host, got[1].path, got[3].path, got[9].host, got[9].path) == ("a.example.net", "/en/x", "/de/", "x.net", "")
    pages = spark.createDataFrame([(i, f"http://{'casino' if i % 2 else 'school'}{i}.test/{i}") for i in range(400)], "page_id bigint, url string")
    labelled = pages.where("page_id < 300").selectExpr("url", "page_id % 2 = 1 blocked")
    judged = url_filter.judge_urls(pages, labelled).where("page_id >= 300").collect()
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in judged)


def test_site_quality_on_held_out_labels(spark):
    good, bad = "the cat and the dog of a house is in the garden ", "WIN!! $$$ ### CLICK!! *** "
    rows = [(i, (bad if i % 4 == 0 else good) * (3 + i % 7), f"h{i % 9}", "en" if i % 2 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id bigint, quality int")
    got = by_id(site_quality.classify_quality(docs, labels))
    assert all(got[i].kept == (i % 4 != 0) for i in range(200, 400))
    assert site_quality.classify_quality(docs, labels.limit(0)).count() == 400
