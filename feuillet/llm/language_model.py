"""Scoring texts with a weighted back-off automaton learned from the corpus.

States are the sequences of none, one or two words that training holds.  A known
continuation is an arc with its smoothed log-probability; for any other word the
state's failure arc leads, with its weight, to the state one word shorter, and at
last to the smoothed word counts.  A text is read once from left to right: the
walk carries the state and adds up the weights it passes.

The automaton grows with the corpus, so no worker holds all of it.  Each part of
the corpus (some two million tokens) asks for the counts of the distinct sequences
in its own texts, builds the small automaton that they form, and walks its texts.
One exchange both adds up and answers: a part sends each of its sequences once,
with its count in the part's training texts, to the range of hashes it falls in;
the range adds up the counts of all parts and sends every part its totals.  So no
sequence is hot, and every range holds a bounded number of them.

With c for counts, a word w has after the words h, of which h' is the last part:

    p(w | h) = l * c(h w) / c(h) + (1 - l) * p(w | h'),   l = (c(h) - 1) / (c(h) - 1 + TRUST)

These add up to one.  A sequence seen once says nothing about what follows it, so
text that is unlike all other text gains nothing from having been in training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .corpus import read_table
from .words import SLICE_BYTES, mix, slices, text_bytes, word_hashes

PART_TOKENS = 1 << 21   # asked for and walked in one place; a longer text stands alone
RANGE_TOKENS = 1 << 20  # of the corpus for each range of hashes
RUN = 256               # tokens that one walk reads; a part's walks advance together
TRUST = 60.0            # sightings after which a state weighs as much as the shorter one
ADDED = 0.1             # to each word count
SCORES = ("base_score", "score", "unlearned_score")

BEGIN, END = np.uint64(0x5BD1E995A5A5A5A5), np.uint64(0x2545F4914F6CDD1D)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of a slice of texts at a time, END after each text, and offsets."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets, 2 * SLICE_BYTES):
        words, at = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        at = at + np.arange(len(at))
        out = np.full(at[-1], END, np.uint64)
        inside = np.ones(len(out), bool)
        inside[at[1:] - 1] = False
        out[inside] = words
        yield out, at


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of the training texts of each batch with their counts; without a word, the count of all tokens."""
    for batch in batches:
        learned, size = batch.filter(batch.column(0)).column(1), sum(len(t) for t, _ in _tokens(batch.column(1)))
        words, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in _tokens(learned))]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(words.view(np.int64)), pa.nulls(1, pa.int64())]),
                                          pa.array(np.append(times, size))], ["word", "times"])


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places of all numbers side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], n * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).reshape(n)


def _steps(keys: np.ndarray) -> np.ndarray:
    """Sorted numbers as differences; np.cumsum undoes it."""
    return np.diff(keys, prepend=np.uint64(0))


def _sequences(words: np.ndarray, token: np.ndarray, at: np.ndarray,
               bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes, of so many bits, of the distinct words, pairs and triples of texts, and the places of each in them.

    ``token`` numbers the words of the texts, ``at`` are the texts' offsets.  BEGIN
    stands before the first word.  The places are those of each word, and, for each
    token, of the pair and triple that end there (without a triple, the number of hashes).
    """
    tokens, first = words[token], at[:-1]
    one = np.concatenate([[BEGIN], tokens[:-1]])
    one[first] = BEGIN
    pair = mix(one * np.uint64(3) + tokens)
    triple = mix(np.concatenate([[BEGIN], pair[:-1]]) * np.uint64(3) + tokens)
    inner = np.ones(len(tokens), bool)
    inner[first] = False
    keys, place = np.unique(np.concatenate([words, pair, triple[inner]]) >> np.uint64(64 - bits), return_inverse=True)
    third = np.full(len(tokens), len(keys))
    third[inner] = place[len(words) + len(tokens):]
    return keys, place[:len(words)], place[len(words):len(words) + len(tokens)], third


def _walk(at: np.ndarray, word: np.ndarray, pair: np.ndarray, triple: np.ndarray, known: np.ndarray,
          arc: np.ndarray, failure: np.ndarray, run: int) -> np.ndarray:
    """Log-probability of each text, read from left to right through the automaton.

    ``word``, ``pair`` and ``triple`` name, for each token, the arcs that lead to it from
    states of none, one and two words; the last entry of ``failure`` is the state BEGIN.
    Long texts are read in runs of ``run`` tokens.  A run starts two tokens early with the empty state:
    as states hold two words at most, it then has the state of a walk from the start.
    """
    sizes = np.diff(at)
    runs = -(-sizes // run)
    text = np.repeat(np.arange(len(sizes)), runs)
    counted = at[text] + run * (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs))
    begin = np.maximum(counted - 2, at[text])
    length = np.minimum(counted + run, at[text + 1]) - begin
    order = np.argsort(-length, kind="stable")
    text, counted, begin, length = text[order], counted[order], begin[order], length[order]
    depth = (begin == at[text]).astype(np.int8)
    state = np.full(len(text), len(failure) - 1)
    total = np.zeros(len(text))
    for step in range(int(length[0])):
        n = int(np.searchsorted(-length, -step, "left"))  # the runs that are not at their end
        here = begin[:n] + step
        from_two = depth[:n] == 2
        by_triple = from_two & known[triple[here]]
        failed = from_two & ~by_triple
        weight = np.where(failed, failure[state[:n]], 0.0)
        shorter = np.where(failed, word[here - 1], state[:n])
        from_one = failed | (depth[:n] == 1)
        by_pair = from_one & known[pair[here]]
        weight += np.where(from_one & ~by_pair, failure[shorter], 0.0)
        weight += arc[np.where(by_triple, triple[here], np.where(by_pair, pair[here], word[here]))]
        total[:n] += np.where(here >= counted[:n], weight, 0.0)
        longer = by_triple | by_pair
        depth[:n] = np.where(longer, 2, known[word[here]])
        state[:n] = np.where(longer, pair[here], word[here])
    return np.bincount(text, total, len(sizes))


class Model(NamedTuple):
    """What every part needs to know of the whole corpus."""

    texts: int    # in training, which is the count of the state BEGIN
    mass: float   # of all smoothed word counts
    trust: float
    bits: int     # of the hash of a sequence
    run: int


def _score(words: np.ndarray, token: np.ndarray, at: np.ndarray, learned: np.ndarray, counts: np.ndarray,
           check: int, model: Model) -> tuple[np.ndarray, ...]:
    """Known tokens, base score, score and unlearned score of each text, from the counts of its sequences."""
    keys, word, pair, triple = _sequences(words, token, at, model.bits)
    if len(counts) != len(keys) or int(keys.sum().view(np.int64)) != check:
        raise ValueError("the texts changed or changed places while they were scored; store them first")
    word, inner = word[token], np.flatnonzero(triple < len(keys))
    before = np.concatenate([[len(keys)], word[:-1]])
    before[at[:-1]] = len(keys)

    def walk(counts: np.ndarray) -> np.ndarray:
        rest = model.trust / (np.maximum(counts - 1, 0) + model.trust)

        def smooth(arc: np.ndarray, state: np.ndarray, shorter: np.ndarray) -> None:
            chance[arc] = (1 - rest[state]) * counts[arc] / np.maximum(counts[state], 1) + rest[state] * shorter

        chance = np.ones(len(counts))
        chance[word] = (counts[word] + ADDED) / model.mass
        smooth(pair, before, chance[word])
        smooth(triple[inner], pair[inner - 1], chance[pair[inner]])
        known = counts > 0
        known[-1] = False
        return _walk(at, word, pair, triple, known, np.log10(chance, out=chance), np.log10(rest, out=rest), model.run)

    counts = np.append(counts, model.texts).astype(float)
    score = walk(counts)
    return (np.add.reduceat((counts[word] > 0).astype(np.int64), at[:-1]),
            np.add.reduceat(np.log10((counts[word] + ADDED) / model.mass), at[:-1]),
            score, np.where(learned, walk(np.maximum(counts - 1, 0)), score) if learned.any() else score)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens and three scores of every row (doc_id, text).

    The automaton learns from the rows where ``training`` holds (not where it is
    null).  Tokens are the words, ASCII capitals as small letters, and one end per
    text; a null text has only its end.  base_score adds log10 of the smoothed share
    of each token, score the weights of the walk.  A model knows its training texts
    by heart, so unlearned_score counts each sequence of such a text once less: it
    ranks them together with other texts, whose unlearned_score is their score.
    ``docs`` is read several times and must give its rows in the same order each time,
    as a stored table does; else the job fails.
    Rows that share a doc_id, or have none, are scored one by one.  Without training
    texts all scores are 0.
    """
    ship_package(docs.sparkSession)
    learn = F.coalesce(training, F.lit(False))
    word, times = F.col("word"), F.col("times")
    total, distinct, texts, size = docs.select(learn.alias("learn"), "text") \
        .mapInArrow(_count_words, "word bigint, times bigint").groupBy("word").agg(F.sum("times").alias("times")) \
        .agg(*[F.coalesce(c, F.lit(0)) for c in (F.sum(F.when(word.isNotNull(), times)), F.count("word"), F.sum(
            F.when(word == int(END.view(np.int64)), times)), F.sum(F.when(word.isNull(), times)))]).first()
    ranges = size // RANGE_TOKENS + 1
    bits = min(64, (2 * size).bit_length() + 30)  # two different sequences meet less than once in 2**30
    model = Model(texts, total + ADDED * (distinct + 1), TRUST, bits, RUN)
    bounds = np.array([(k << bits) // ranges for k in range(1, ranges)], np.uint64)

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Number, distinct words, tokens, sizes, training marks and ids of the texts of each part."""
        def whole() -> tuple:
            ids, learned, tokens, sizes = zip(*waiting)
            return part, *np.unique(np.concatenate(tokens), return_inverse=True), np.concatenate(sizes), np.concatenate(learned), \
                [i for x in ids for i in x.to_pylist()]

        part, waiting, size = None, [], 0
        for batch in batches:
            row, learned, first = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), 0
            for tokens, at in _tokens(batch.column(3)):
                last = first + len(at) - 1
                part = part if waiting else int(row[first])
                waiting.append((batch.column(2)[first:last], learned[first:last], tokens, np.diff(at)))
                first, size = last, size + len(tokens)
                if size >= PART_TOKENS:
                    yield whole()
                    waiting, size = [], 0
        if waiting:
            yield whole()

    # The check sum tells whether both readings of the texts gave the same parts.
    schema = pa.schema([("part", pa.int64()), ("span", pa.int32()), ("counts", pa.binary()), ("check", pa.int64()),
                        *((c, pa.binary()) for c in ("words", "tokens", "sizes", "learned")), ("doc_id", pa.list_(pa.int64()))])
    asked = "part bigint, span int, counts binary, check bigint"
    columns = asked + ", words binary, tokens binary, sizes binary, learned binary, doc_id array<bigint>"

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sequences of each part, with their counts in training, by range of hashes."""
        for part, words, token, sizes, learned, _ in parts(batches):
            keys, word, pair, triple = _sequences(words, token, np.concatenate([[0], np.cumsum(sizes)]), model.bits)
            learn = np.repeat(learned, sizes)
            times = np.bincount(np.concatenate([word[token[learn]], pair[learn], triple[learn]]), minlength=len(keys) + 1)
            edges, check = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)], int(keys.sum().view(np.int64))
            rows = [(part, k, _pack(times[a:b]), check, _pack(_steps(keys[a:b]))) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [*schema.types[:4], pa.binary()])],
                                             [*schema.names[:4], "keys"])

    def send_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, token, sizes, learned, ids in parts(batches):
            yield pa.RecordBatch.from_pylist([{
                "part": part, "words": _pack(_steps(words)), "tokens": _pack(token.astype(np.uint32)), "sizes": _pack(sizes),
                "learned": _pack(learned), "doc_id": ids}], schema=schema)

    def answer(table: pa.Table) -> pa.Table:
        """The counts of one range added up, for each part in the order it asked."""
        keys = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
        times = np.concatenate([_unpack(x, np.int64) for x in table["counts"].to_pylist()])
        edges = np.cumsum([len(k) for k in keys])[:-1]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.split(np.bincount(which, times).astype(np.int64)[which], edges)
        return table.drop_columns("keys").set_column(2, "counts", pa.array([_pack(c) for c in counts], pa.binary()))

    def walk(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: -1 if r["span"] is None else r["span"])
        texts = rows.pop(0)
        sizes = _unpack(texts["sizes"], np.int64)
        words = np.cumsum(_unpack(texts["words"], np.uint64), dtype=np.uint64)
        scores = _score(words, _unpack(texts["tokens"], np.uint32), np.concatenate([[0], np.cumsum(sizes)]),
                        _unpack(texts["learned"], bool), np.concatenate([_unpack(r["counts"], np.int64) for r in rows]),
                        rows[0]["check"], model)
        return pa.table([pa.array(texts["doc_id"], pa.int64()), sizes, *scores], ["doc_id", "n_tokens", "n_known", *SCORES])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), learn.alias("learn"), F.col("doc_id").cast("bigint"), "text")
    counts = rows.mapInArrow(ask, asked + ", keys binary").groupBy("span").applyInArrow(answer, asked)
    scores = counts.unionByName(rows.mapInArrow(send_texts, columns), allowMissingColumns=True).groupBy("part") \
        .applyInArrow(walk, "doc_id bigint, n_tokens bigint, n_known bigint, " + ", ".join(f"{c} double" for c in SCORES))
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                         *[F.col(c) if total else F.lit(0.0).alias(c) for c in SCORES])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of nine tenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
