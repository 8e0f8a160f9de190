"""Byte-level BPE as a finite-state transducer that is built while it runs.

Encoding reads one byte after another.  A state stands for the last token that is
certain and the bytes after it.  For each place in these bytes it knows the last
token of the encoding that ends there; of all tokens that end at a new byte exactly
one fits behind the encoding before it.  A token is emitted as soon as no later byte
can change it: when the encodings of all places where another token may still begin
agree on it.  That takes a lookahead of no more than the longest vocabulary entry.
States and steps are worked out when a text first needs them.

Decoding joins the bytes of the ids and reads them as UTF-8 step by step, so a
character whose bytes are spread over several ids, or over two blocks of ids,
comes out whole.

Tokenizer files are rank files: a line holds an entry in base64 and its rank, which
is its id and the priority of the merge that makes it.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package
from .chunks import Remembered, blank_chunks
from .corpus import read_table

# How these vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MOST_STATES = 400_000  # states and pairs of tokens that a worker keeps; others are worked out each time
DECODED_AT_ONCE = 1 << 16
START = -1


class State:
    """Bytes that wait behind the last certain token, and the last token of the encoding up to each.

    ``open`` lists the places where another token may still begin.
    """

    __slots__ = ("waiting", "last", "open", "steps")

    def __init__(self, waiting: bytes, last: tuple[int, ...], open: tuple[int, ...]):
        self.waiting = waiting
        self.last = last
        self.open = open
        self.steps: dict[int, tuple[State, list[int]]] = {}


class Transducer:
    """The merges of one vocabulary, compiled step by step."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.start = State(b"", (START,), (0,))
        self.states = {(START, b""): self.start}

    def merge(self, word: bytes) -> list[int]:
        """The definition: the lowest rank first, the leftmost among equals."""
        none = len(self.ranks)
        look = self.ranks.get
        parts = [word[i:i + 1] for i in range(len(word))]
        found = [look(word[i:i + 2], none) for i in range(len(word) - 1)]
        while found and (best := min(found)) < none:
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del found[at]
            if at:
                found[at - 1] = look(parts[at - 1] + parts[at], none)
            if at < len(found):
                found[at] = look(parts[at] + parts[at + 1], none)
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (or begin a word): merging the two leaves them as they are."""
        known = self.fitting.get((left, right))
        if known is None:
            both = [right] if left == START else [left, right]
            known = self.merge(b"".join(map(self.tokens.__getitem__, both))) == both
            if len(self.fitting) < MOST_STATES:
                self.fitting[left, right] = known
        return known

    def tokens_to(self, place: int, last: tuple[int, ...]) -> list[tuple[int, int]]:
        """The encoding that ends at a place, as (end, token), the last token first."""
        out = []
        while place:
            out.append((place, last[place]))
            place -= len(self.tokens[last[place]])
        return out

    def step(self, state: State, byte: int) -> tuple[State, list[int]]:
        """The next state and the tokens that are certain now."""
        waiting, last = state.waiting + bytes([byte]), state.last
        end, ranks, openings = len(waiting), self.ranks, self.openings
        for at in state.open:
            token = ranks.get(waiting[at:])
            if token is not None and self.fits(last[at], token):
                break
        last += (token,)
        still = [at for at in state.open if waiting[at:] in openings]
        still.append(end)
        out: list[int] = []
        certain = 0
        if still[0]:
            way = self.tokens_to(end, last)
            agreed = {place for place, _ in way}
            for at in still[:-1]:
                agreed &= {place for place, _ in self.tokens_to(at, last)}
            if agreed:
                certain = max(agreed)
                out = [t for place, t in reversed(way) if place <= certain]
                waiting, last = waiting[certain:], last[certain:]
        following = self.states.get((last[0], waiting))
        if following is None:
            following = State(waiting, last, tuple([at - certain for at in still]))
            if len(self.states) >= MOST_STATES:
                return following, out
            self.states[last[0], waiting] = following
        state.steps[byte] = following, out
        return following, out

    def encode(self, word: bytes) -> list[int]:
        """Ids of one piece of a split text.  A piece that is an entry itself is not merged."""
        if word in self.ranks:
            return [self.ranks[word]]
        out: list[int] = []
        state = self.start
        for byte in word:
            state, certain = state.steps.get(byte) or self.step(state, byte)
            if certain:
                out += certain
        return out + [t for _, t in reversed(self.tokens_to(len(state.last) - 1, state.last))]


class ByteBpe:
    """A rank file, ready to encode whole texts and to decode ids."""

    def __init__(self, file: str):
        with open(file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.transducer = Transducer(ranks)
        self.table = [self.transducer.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.known = Remembered(128 << 20)

    def chunk(self, text: str) -> bytes:
        encode = self.transducer.encode
        return array("I", [i for piece in SPLIT.findall(text) for i in encode(piece.encode())]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it are plain text."""
        if not text:
            return np.zeros(0, "<u4")
        known, out = self.known, []
        first, *rest = blank_chunks(text)
        out.append(self.chunk(first))
        for chunk in rest:
            ids = known.get(chunk)
            out.append(known.keep(chunk, self.chunk(" " + chunk)) if ids is None else ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of some ids, block by block.  Bytes that are no UTF-8 become U+FFFD."""
        read = codecs.getincrementaldecoder("utf-8")("replace").decode
        for at in range(0, len(ids), DECODED_AT_ONCE):
            yield read(b"".join(map(self.table.__getitem__, ids[at:at + DECODED_AT_ONCE].tolist())))
        if rest := read(b"", True):
            yield rest


_loaded: dict[str, ByteBpe] = {}


def load_tokenizer(file: str) -> ByteBpe:
    """The tokenizer of a rank file, built once per worker."""
    if file not in _loaded:
        _loaded[file] = ByteBpe(file)
        gc.freeze()  # the tables live as long as the worker
    return _loaded[file]


def encode_documents(docs: DataFrame, tokenizer: str, keep_text: bool = True) -> DataFrame:
    """doc_id, n_tokens, digests and, if wanted, ids and decoded text of every row (doc_id, text).

    ``tokenizer`` is a rank file that every executor can open.  A null or empty
    text has no ids.  Rows that repeat a doc_id, or have none, each give a row; other
    columns are left out.  ids_sha256 is taken over the ids as little-endian unsigned
    32-bit integers, decoded_sha256 over the decoded text in UTF-8.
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
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for text in part.column(1):
                    ids = bpe.encode(text.as_py() or "")
                    digest, decoded = hashlib.sha256(), []
                    for piece in bpe.decode(ids):
                        digest.update(piece.encode())
                        if keep_text:
                            decoded.append(piece)
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), digest.hexdigest())
                                + ((ids.astype(np.int32), "".join(decoded)) if keep_text else ()))
                columns = [part.column(0), *map(pa.array, zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.selectExpr("CAST(doc_id AS bigint) doc_id", "text").mapInArrow(encode, schema)


def document_byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, folder, "documents"), file, keep_text=False)
