"""BPE encoding and decoding: speculate, verify, and merge only what fails.

For each distinct new word the longest vocabulary entry at every position is
proposed.  A proposal is the true encoding exactly when no merge would cross
the border of any two neighbouring tokens, and that is checked for all pairs at
once with numpy.  Only words with a failing pair go through the merges one by
one.  A worker keeps the results of distinct chunks until they fill ``REMEMBERED`` bytes.

Tokenizer files are those of the ``tokenizers`` library with a BPE model, an
end-of-word suffix, NFC and small letters, and white space dropped.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package
from .corpus import read_table

REMEMBERED = 48 << 20
NEVER = 1 << 30
# What the tokenizer's own patterns call white space; str.split() also splits at these four.
NOT_BLANK = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the
    letters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class SpeculativeBpe:
    """One tokenizer file, ready to encode whole texts and decode ids."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        self.size = max(self.names) + 1
        at_special = "|".join(map(re.escape, self.special))
        self.at_special = re.compile(f"({at_special})") if at_special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        made_by: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            a, b, made = vocab[left], vocab[right], vocab[left + right]
            self.merges[a, b] = rank, made
            made_by.setdefault(made, (a, b, rank))
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        self.first_parts = self._edge(made_by, 0)
        self.last_parts = self._edge(made_by, 1)

        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        self.base_inner = {c: vocab[c] for c in self.letters.values()}
        self.base_final = {c: vocab[c + self.suffix] for c in self.letters.values()}
        for text, i in vocab.items():
            ends = text.endswith(self.suffix)
            bare = text[:-len(self.suffix)] if ends else text
            if bare and self.merge(bare, ends) == [i]:  # an entry that merging never reaches is not proposed
                (self.final if ends else self.inner)[bare] = i
        self.reach: dict[str, int] = {}  # by the first three letters, the length of the longest entry
        for text in [*self.inner, *self.final]:
            self.reach[text[:3]] = max(len(text), self.reach.get(text[:3], 2))
        self.kind = np.uint16 if self.size <= 1 << 16 else np.uint32
        self.chunks: dict[str, bytes] = {s: np.array([i], self.kind).tobytes() for s, i in self.special.items()}
        self.decimal = [str(i) for i in range(self.size)]
        self.room = REMEMBERED

    def _edge(self, made_by: dict, side: int) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the symbols that stand at one edge while it is built, and
        the rank of the merge that swallows each (``NEVER`` for the token itself)."""
        rows = []
        for token in range(self.size):
            row, until = [], NEVER
            while True:
                row.append((token, until))
                if token not in made_by:
                    break
                until = made_by[token][2]
                token = made_by[token][side]
            rows.append(row)
        deep = max(map(len, rows))
        table = np.full((2, self.size, deep), -1, np.int64)
        for i, row in enumerate(rows):
            table[:, i, :len(row)] = np.array(row).T
        return table[0], table[1]

    def merge(self, word: str, ends: bool = True) -> list[int]:
        """The exact encoding: the lowest-ranked merge first, the leftmost among equals."""
        ids = [self.base_inner[c] for c in word]
        if ends:
            ids[-1] = self.base_final[word[-1]]
        return self._merge_long(ids) if len(ids) > 40 else self._merge_short(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Keep the rank of every neighbouring pair in a list."""
        look, none = self.merges.get, (NEVER, 0)
        ranks = [look(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) is not none:
            at = ranks.index(best)
            ids[at:at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = look((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = look((ids[at], ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """Keep the pairs in a queue, so that time grows little faster than the length."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(self.merges[p][0], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = self.merges[a, b][1], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (p := (ids[k], ids[after[k]])) in self.merges:
                    heapq.heappush(queue, (self.merges[p][0], k, *p))
        return [i for i in ids if i is not None]

    def propose(self, word: str) -> list[int]:
        """The longest entry at each position."""
        out, at, n = [], 0, len(word)
        inner, final, reach = self.inner, self.final, self.reach
        while at < n:
            to = min(n, at + reach.get(word[at:at + 3], 2))
            if to == n and (i := final.get(word[at:])) is not None:
                out.append(i)
                break
            to = min(to, n - 1)
            while (i := inner.get(word[at:to])) is None:
                to -= 1
            out.append(i)
            at = to
        return out

    def agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between each left and right token.

        A symbol at the border lives until the merge that swallows it inside its
        token.  A crossing merge comes first if its rank is lower than both; on a
        tie the left one of two equal merges is done first.
        """
        fine = np.ones(len(left), bool)
        (lasts, until), (firsts, till) = self.last_parts, self.first_parts
        for i in range(lasts.shape[1]):
            for j in range(firsts.shape[1]):
                todo = np.flatnonzero(fine & (lasts[left, i] >= 0) & (firsts[right, j] >= 0))
                if not len(todo):
                    break
                a, b = left[todo], right[todo]
                key = lasts[a, i] * self.size + firsts[b, j]
                at = np.searchsorted(self.pair_keys, key)
                rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
                fine[todo[(rank < until[a, i]) & (rank <= till[b, j]) & (rank < NEVER)]] = False
        return fine

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words given in byte letters."""
        proposals = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposals), np.int64, len(proposals))
        ids = np.fromiter((i for p in proposals for i in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        fine = self.agree(pairs // self.size, pairs % self.size)
        for w in np.unique(owner[inside[~fine[which]]]).tolist():
            proposals[w] = self.merge(words[w])
        return proposals

    def split(self, chunk: str) -> list[str]:
        """The words of a text without special tokens, in byte letters."""
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")  # no final sigma
        found = self.words.findall(chunk.lower())
        if chunk.isascii() and chunk.isprintable():  # these letters stand for themselves
            return found
        return [w.encode().decode("latin-1").translate(self.letters) for w in found]

    def learn(self, chunks: Iterable[str]) -> dict[str, bytes]:
        """The ids of new chunks, as bytes."""
        split = {c: self.split(c) for c in chunks}
        words = list({w for ws in split.values() for w in ws})
        ids = dict(zip(words, self.encode_words(words)))
        return {c: np.array([i for w in ws for i in ids[w]], self.kind).tobytes() for c, ws in split.items()}

    def decode(self, ids: Iterable[int]) -> str:
        """Without a decoder in the file, the tokens joined by single spaces."""
        return " ".join(map(self.names.__getitem__, ids))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text.  Its chunks lie between blanks, so no word spans two."""
        parts: list[list[str]] = []
        for text in texts:
            cut = self.at_special.split(text) if "<" in text and self.at_special else [text]
            chunks: list[str] = []
            for k, part in enumerate(cut):
                chunks += part.split() if k % 2 == 0 and not NOT_BLANK.search(part) else [part]
            parts.append(chunks)
        found = self.learn(set().union(*parts).difference(self.chunks))
        self.chunks.update(found)
        for chunks in parts:
            yield np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), self.kind).tolist()
        size = sum(120 + sys.getsizeof(chunk) + sys.getsizeof(ids) for chunk, ids in found.items())
        if size > self.room:
            for chunk in found:
                del self.chunks[chunk]
        else:
            self.room -= size


_loaded: dict[str, SpeculativeBpe] = {}


def load_tokenizer(file: str) -> SpeculativeBpe:
    """The tokenizer of a file, built once per worker."""
    if file not in _loaded:
        _loaded[file] = SpeculativeBpe(file)
        gc.freeze()  # the tables live as long as the worker
    return _loaded[file]


def encode_documents(docs: DataFrame, tokenizer: str, keep_text: bool = True) -> DataFrame:
    """doc_id, n_tokens, digests and, if wanted, ids and decoded text of every row (doc_id, text).

    ``tokenizer`` is a file that every executor can open.  A null text counts
    as an empty one, which has no ids.  ids_sha256 is taken over the decimal ids
    joined by one space, decoded_sha256 over the decoded text.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    types = [pa.int64(), pa.string(), pa.string()]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if keep_text:
        names += ["ids", "decoded"]
        types += [pa.list_(pa.int32()), pa.string()]
        schema += ", ids array<int>, decoded string"

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for ids in bpe.encode([t or "" for t in part.column(1).to_pylist()]):
                    decoded = bpe.decode(ids)
                    rows.append((len(ids), sha(" ".join(map(bpe.decimal.__getitem__, ids))), sha(decoded))
                                + ((ids, decoded) if keep_text else ()))
                columns = [part.column(0), *map(pa.array, zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)
        pa.default_memory_pool().release_unused()  # an idle worker holds no buffers

    return docs.selectExpr("CAST(doc_id AS bigint) doc_id", "text").mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, folder, "documents"), file, keep_text=False)
