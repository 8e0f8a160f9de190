"""How the tokens of two tokenizers lie over the same texts.

Token borders that both tokenizers set cut a text into groups.  Most groups hold one
token of each, with the same bytes.  For these a table made once names the second
tokenizer's id for each id of the first, and their documents are counted in a vector as
long as the vocabulary.  Only pairs of other groups are counted by a shuffle.

With the counts known, a second pass sums them over the links of each text.  The
counts of the ``FREQUENT`` most frequent pairs travel to all tasks; links of rarer
pairs look theirs up by a join.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .bpe import byte_letters
from .chunks import Remembered, run_chunks
from .corpus import cut, read_table

FREQUENT = 1 << 20      # pairs whose counts every task gets, 16 bytes each
WAITING = 1 << 21       # pairs that a task gathers before it adds them up
B_BITS = 20             # a pair is (id of the first tokenizer << B_BITS) + id of the second
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligner:
    """Two tokenizers, ready to align texts: a byte-level file and a piece model with byte fallback."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        special = self.a.get_added_tokens_decoder()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = token.encode() if i in special else bytes(map(letters.__getitem__, token))
        self.b_bytes = []
        for piece in map(self.b.id_to_piece, range(self.b.get_piece_size())):
            byte = BYTE_PIECE.fullmatch(piece)
            self.b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.blank = self.b.piece_to_id("▁")
        # The later of two pieces with equal bytes counts, which is the one that is no byte piece.
        same = {token: i for i, token in enumerate(self.b_bytes)}
        self.same = np.array([same.get(token, -1) for token in self.a_bytes], np.int64)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side)), np.int64) for side in (self.a_bytes, self.b_bytes))
        self.known = Remembered(128 << 20)

    def learn(self, chunks: list[str]) -> Iterator[tuple[str, tuple[bytes, bytes, str] | None]]:
        """The alignment of each chunk with the blank before it: links and numbers of tokens
        and groups as 64-bit integers, and the groups as text.  It is None if the bytes of
        either side differ from the chunk.

        All chunks are encoded as one text.  If its bytes differ, halves of it are tried.
        """
        text = "".join([" " + chunk for chunk in chunks])
        a = np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
        b = np.array(self.b.encode(text[1:]) or [self.blank], np.int64)
        data = text.encode()
        if not b"".join(map(self.a_bytes.__getitem__, a.tolist())) == data == b"".join(map(self.b_bytes.__getitem__, b.tolist())):
            half = len(chunks) // 2
            if half:
                yield from self.learn(chunks[:half])
                yield from self.learn(chunks[half:])
            else:
                yield chunks[0], None
            return
        # Two tokens overlap in exactly one of the ranges between neighbouring borders of either side.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        borders = np.union1d(a_ends, b_ends)
        links = (a[np.searchsorted(a_ends, borders)] << B_BITS) + b[np.searchsorted(b_ends, borders)]
        shared = np.intersect1d(a_ends, b_ends)
        # The tokens of both sides as text, group by group, each with the mark that follows it.
        group = np.concatenate([np.searchsorted(shared, a_ends) * 2, np.searchsorted(shared, b_ends) * 2 + 1])
        order = np.argsort(group, kind="stable")
        ids, last = np.concatenate([a, b])[order].tolist(), np.diff(group[order], append=-1) != 0
        marks = np.where(last, np.where(group[order] % 2, ";", "|"), ",").tolist()
        words = [f"{i}{mark}" for i, mark in zip(ids, marks)]

        ends = np.cumsum([len(chunk.encode()) + 1 for chunk in chunks])
        to = np.stack([np.searchsorted(side, ends, "right") for side in (a_ends, b_ends, shared, borders)], axis=1)
        numbers = np.diff(to, axis=0, prepend=0)[:, :3]
        at = at_link = 0
        for chunk, of, (in_a, in_b, _, to_link) in zip(chunks, numbers, to.tolist()):
            yield chunk, (links[at_link:to_link].tobytes(), of.tobytes(), "".join(words[at:in_a + in_b]))
            at, at_link = in_a + in_b, to_link

    def texts(self, texts: list[str | None]) -> Iterator[list[tuple[bytes, bytes, str]]]:
        """The alignments of the chunks of each text; none for an empty text or one that a tokenizer changes."""
        cuts = [run_chunks(text) if text else [] for text in texts]
        known = self.known
        missing = set().union(*cuts).difference(known)
        # Only behind a visible character a blank begins a token of either tokenizer.
        plain = [c for c in missing if c and not c[-1].isspace()]
        new = dict(self.learn(plain)) if plain else {}
        for chunk in missing.difference(plain):
            new |= self.learn([chunk])
        for chunk, found in new.items():
            known.keep(chunk, found, 300 + 20 * len(chunk))
        for chunks in cuts:
            found = [known.get(c) or new.get(c) for c in chunks]
            yield [] if None in found else found


_loaded: dict[tuple[str, str], Aligner] = {}


def load_aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two files, built once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if (byte_level, pieces) not in _loaded:
        _loaded[byte_level, pieces] = Aligner(byte_level, pieces)
        gc.freeze()  # the tables live as long as the worker
    return _loaded[byte_level, pieces]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield batch.slice(at, 500)


def _added_up(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(where, np.concatenate(docs), len(keys)).astype(np.int64)


def pair_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """(pair, docs): in how many rows of ``docs`` (text) the tokens of a pair overlap."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_level, pieces)
        regular = np.zeros(len(aligner.same), np.int64)
        pairs, times, waiting = [], [], 0
        out = lambda keys, n: pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "docs"])
        for part in _slices(batches):
            own = []
            for found in aligner.texts(part.column(0).to_pylist()):
                if found:
                    own.append(np.unique(np.frombuffer(b"".join({links for links, _, _ in found}), np.int64)))
            if not own:
                continue
            own = np.concatenate(own)
            a, b = own >> B_BITS, own & ((1 << B_BITS) - 1)
            one_to_one = aligner.same[a] == b
            regular += np.bincount(a[one_to_one], minlength=len(regular))
            keys, n = np.unique(own[~one_to_one], return_counts=True)
            pairs.append(keys)
            times.append(n)
            waiting += len(keys)
            if waiting > WAITING:
                keys, n = _added_up(pairs, times)
                pairs, times, waiting = [keys], [n], len(keys)
                if waiting > WAITING // 2:
                    yield out(keys, n)
                    pairs, times, waiting = [], [], 0
        if pairs:
            yield out(*_added_up(pairs, times))
        used = np.flatnonzero(regular)
        yield out((used << B_BITS) + aligner.same[used], regular[used])

    return docs.select("text").mapInArrow(count, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) on how the tokens of two tokenizers overlap.

    Both encode the text with a blank before it, special tokens being plain text.  A
    text that is null or empty, or whose bytes a tokenizer changes, has no tokens:
    zeros and an empty digest.  Columns: doc_id; n_a and n_b, the tokens; n_groups;
    n_links, pairs of tokens that overlap; n_best, links whose pair is the most frequent
    of its first id; count_sum, the counts of all links' pairs; groups_sha256.  A
    pair's count is the number of rows that hold it linked.  Rows that repeat a doc_id,
    or have none, each count and give a row; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = cut(pair_counts(docs, byte_level, pieces))
    by_a = F.shiftright("pair", B_BITS)
    # One row for each id of the first vocabulary, and a stated number of pairs.
    best = counts.groupBy(by_a.alias("a")).agg(F.max("docs").alias("docs")).toArrow()
    top = counts.orderBy(F.desc("docs"), "pair").limit(frequent).toArrow()
    best_of = np.zeros(max(best["a"].to_pylist(), default=0) + 1, np.int64)
    best_of[best["a"].to_numpy()] = best["docs"].to_numpy()
    order = np.argsort(top["pair"].to_numpy())
    top_pairs, top_docs = top["pair"].to_numpy()[order], top["docs"].to_numpy()[order]

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"]
    schema = "doc_id bigint, " + ", ".join(f"{n} bigint" for n in names[1:7]) + ", groups_sha256 string, rare array<bigint>"

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_level, pieces)
        for part in _slices(batches):
            rows = []
            for found in aligner.texts(part.column(1).to_pylist()):
                if not found:
                    rows.append((0, 0, 0, 0, 0, 0, "", None))
                    continue
                numbers = np.frombuffer(b"".join([of for _, of, _ in found]), np.int64).reshape(-1, 3).sum(axis=0)
                links = np.frombuffer(b"".join([links for links, _, _ in found]), np.int64)
                at = np.minimum(np.searchsorted(top_pairs, links), len(top_pairs) - 1)
                there = top_pairs[at] == links
                n = top_docs[at[there]]
                rows.append((*numbers.tolist(), len(links), int((n == best_of[links[there] >> B_BITS]).sum()), int(n.sum()),
                             hashlib.sha256("".join([groups for _, _, groups in found])[:-1].encode()).hexdigest(),
                             None if there.all() else links[~there]))
            columns = [part.column(0), *map(pa.array, zip(*rows), [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64())])]
            yield pa.RecordBatch.from_arrays(columns, names)

    scored = docs.selectExpr("CAST(doc_id AS bigint) doc_id", "text").mapInArrow(score, schema)
    scored = cut(scored.withColumn("row", F.monotonically_increasing_id()))
    asked = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    of = F.broadcast(spark.createDataFrame(best.rename_columns(["a", "most"])))
    found = asked.join(counts, "pair").withColumn("a", by_a).join(of, "a").groupBy("row").agg(
        F.sum(F.col("times") * F.col("docs")).alias("more_sum"),
        F.sum(F.when(F.col("docs") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"))
    more = lambda c, extra: (F.col(c) + F.coalesce(F.col(extra), F.lit(0))).alias(c)
    return scored.join(found, "row", "left").select(
        *names[:5], more("n_best", "more_best"), more("count_sum", "more_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The alignment of a byte-level and a piece tokenizer over all documents.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                        os.path.join(files, "piece_bpe_32k.model"))
