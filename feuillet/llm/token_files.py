"""Token ids of a corpus in compact files: canonical Huffman codes with checkpoints.

A token file is a Parquet folder of parts in ascending doc_id order.  A part holds
the ids of some texts as one bit string in the code that ``codes.parquet`` beside
it describes by its code lengths alone.  Every ``BLOCK`` ids the bit position is
noted, so blocks decode on their own, and a reader takes the same step in all
blocks of a part at once.

Code lengths come from the counts of all ids and are limited (package-merge), so
one table lookup decodes an id.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, ship_package
from .bpe import byte_letters
from .chunks import INNER_BLANK, Remembered
from .corpus import read_table

END = 2                # the id that closes each text
LONGEST = 20           # bits of a code
BLOCK = 256            # ids between two checkpoints
PART = 1 << 19         # ids after which a part is closed, at the end of a text
REMEMBERED = 256 << 20   # bytes of chunks and their ids that a worker keeps

# How byte-level tokenizers split a text.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Letters, then ASCII punctuation: the tokenizer splits such a chunk in two and no further.
WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)\Z")


class ChunkEncoder(Remembered):
    """Encodes texts with the ``tokenizers`` library, each distinct chunk once.

    Byte-level tokenizers cut a text before each single blank, so what stands
    between two blanks has the same ids wherever it occurs.  Keys are chunks
    that follow a blank, values their ids as bytes.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer
        super().__init__(REMEMBERED)
        self.tokenizer = Tokenizer.from_file(file)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def piece(self, text: str) -> bytes:
        """What the tokenizer's splitting leaves whole."""
        letters = text.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters)], self.kind).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        parts = WORD_AND_MARKS.match(chunk)
        if parts and parts[1].isalpha() and max(parts[1]) < "\u0250":
            found = self[parts[1]] + self.piece(parts[2]) if parts[2] else self.piece(" " + chunk)
        elif max(chunk, default=" ") < "\u0250":
            found = b"".join(map(self.piece, SPLIT.findall(" " + chunk)))
        else:
            found = self.whole(" " + chunk)
        return self.keep(chunk, found)

    def ids(self, text: str) -> bytes:
        if not text:
            return b""
        if INNER_BLANK.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        first, *rest = text.split(" ")
        return (self.whole(first) if first else b"") + b"".join(map(self.__getitem__, rest))


_encoders: dict[str, ChunkEncoder] = {}


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits per id of the best prefix code with codes of at most ``longest`` bits; 0 for unused ids.

    Package-merge: in each round, neighbouring weights are packed in pairs and
    sorted in among the single ids again.  Of the last list the first 2n - 2
    entries are taken, which fixes how many are taken of each list before; an id
    gets one bit for each list in which it is taken.
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    level, packed = single, []
    for _ in range(longest):
        is_pack = np.zeros(len(level), bool) if level is single else pack
        packed.append(is_pack)
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([single, pairs])
        by_weight = np.argsort(merged, kind="stable")
        level, pack = merged[by_weight], by_weight >= len(single)
    take = 2 * len(used) - 2
    bits = np.zeros(len(used), np.int64)
    for is_pack in reversed(packed):
        packs = int(is_pack[:take].sum())
        bits[:take - packs] += 1
        take = 2 * packs
    out[order] = bits
    return out


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each id, and the decoding table: for any next ``LONGEST`` bits, id * 32 + code length.

    Codes count up in order of length, then id.
    """
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = np.uint64(1) << (LONGEST - lengths[order].astype(np.uint64)).astype(np.uint64)
    first = np.concatenate([[0], np.cumsum(room)]).astype(np.uint64)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = first[:-1] >> (LONGEST - lengths[order].astype(np.uint64))
    table = np.zeros(1 << LONGEST, np.uint32)
    table[:int(first[-1])] = np.repeat((order.astype(np.uint32) << 5) | lengths[order], room.astype(np.int64))
    return codes, table


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The bit string of some ids, and the bit position of every ``BLOCK``-th id."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    words = np.zeros(int(ends[-1]) // 64 + 2 if len(ids) else 1, np.uint64)
    if len(ids):
        # A code fills the high bits of what is left in its word; what is over goes to the next word.
        word, inside = starts >> 6, (starts & 63).astype(np.uint64)
        top = codes[ids] << (np.uint64(64) - bits.astype(np.uint64))
        cuts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[cuts]] = np.bitwise_or.reduceat(top >> inside, cuts)
        over = np.flatnonzero((starts & 63) + bits > 64)
        words[word[over] + 1] |= top[over] << (np.uint64(64) - inside[over])
    return words.astype(">u8").tobytes(), starts[::BLOCK].astype(np.int64).tobytes()


def unpack(data: bytes, checkpoints: bytes, n: int, table: np.ndarray) -> np.ndarray:
    """All ids of a part, one step in every block at a time."""
    words = np.frombuffer(data, ">u8").astype(np.uint64)
    at = np.frombuffer(checkpoints, np.int64).copy()
    out = np.zeros((len(at), BLOCK), np.uint32)
    for step in range(BLOCK):
        live = len(at) if step < (n - 1) % BLOCK + 1 else len(at) - 1  # only the last block may be short
        here = at[:live]
        word, inside = here >> 6, (here & 63).astype(np.uint64)
        ahead = (words[word] << inside) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - inside))
        entry = table[(ahead >> np.uint64(64 - LONGEST)).astype(np.int64)]
        out[:live, step] = entry >> 5
        at[:live] = here + (entry & 31)
    return out.reshape(-1)[:n]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> None:
    """Encode every row of ``docs`` (doc_id, text) into a new token file ``folder``.

    ``tokenizer`` is a byte-level file of the ``tokenizers`` library that every
    executor can open.  A null text has no ids but its end.  Rows that repeat a
    doc_id each have their own entry.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.setdefault(tokenizer, None) or ChunkEncoder(tokenizer)
        _encoders[tokenizer] = encoder
        stop = np.array([end], encoder.kind).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [encoder.ids(t or "") + stop for t in part.column(1).to_pylist()]
                width = np.dtype(encoder.kind).itemsize
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([width] * len(ids), pa.int32()), pa.array(ids, pa.binary())], ["doc_id", "width", "ids"])

    read = lambda ids, width: np.frombuffer(ids, np.uint16 if width == 2 else np.uint32)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for width, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.bincount(read(ids.as_buffer(), width), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "times"])

    # The ids wait in a table of their own until the counts are complete.
    draft = f"{folder}/draft"
    docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(encode, "doc_id bigint, width int, ids binary") \
        .withColumn("shard", F.spark_partition_id()).write.option("compression", "zstd").parquet(draft)
    ids = spark.read.parquet(draft)
    # One row for each id of the vocabulary.
    counted = ids.select("width", "ids").mapInArrow(count, "id bigint, times bigint") \
        .groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(max(counted["id"].to_pylist(), default=0) + 1, np.int64)
    counts[counted["id"].to_numpy()] = counted["times"].to_numpy()
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codes.parquet")

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical_codes(lengths)
        shard, number, docs, texts = None, 0, [], []

        def close() -> pa.RecordBatch:
            data, checkpoints = pack(np.concatenate(texts), lengths, codes)
            sizes = list(map(len, texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([sum(sizes)], pa.int64()),
                 pa.array([data], pa.binary()), pa.array([checkpoints], pa.binary())],
                ["shard", "part", "doc_ids", "sizes", "n_ids", "bits", "checkpoints"])

        size = 0
        for batch in batches:
            for of, doc, width, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "width", "ids"))):
                if texts and (size >= PART or of != shard):
                    yield close()
                    number, docs, texts, size = number + 1 if of == shard else 0, [], [], 0
                shard = of
                docs.append(doc)
                texts.append(read(ids, width))
                size += len(texts[-1])
        if texts:
            yield close()

    ids.repartition("shard").sortWithinPartitions("shard", "doc_id").select("shard", "doc_id", "width", "ids").mapInArrow(
        parts, "shard int, part int, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, bits binary, checkpoints binary") \
        .write.option("compression", "uncompressed").parquet(f"{folder}/parts.parquet")
    path = spark._jvm.org.apache.hadoop.fs.Path(draft)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_tokens(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and, if wanted, ids of every text of a token file.

    ``start`` counts the ids of all texts before it, and the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    parts = spark.read.parquet(f"{folder}/parts.parquet")
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codes.parquet").first()[0], np.uint8)
    # Starts are summed over shards first, then over the parts of each shard.
    shards = parts.groupBy("shard").agg(F.sum("n_ids").alias("_ids")).withColumn("_before", F.coalesce(F.sum("_ids").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("shard", "_before")
    inside = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("shard", "part", "n_ids").withColumn("_inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))) \
        .join(shards, "shard").select("shard", "part", (F.col("_before") + F.col("_inside")).alias("start"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = canonical_codes(lengths)
        for batch in batches:
            for row in range(len(batch)):
                start, docs, sizes, n, data, checkpoints = (batch.column(c)[row].as_py() for c in range(6))
                ids = unpack(data, checkpoints, n, table).astype("<u4")
                ends = np.cumsum(sizes)
                texts = [ids[b - s:b] for s, b in zip(sizes, ends.tolist())]
                columns = [pa.array(docs, pa.int64()), pa.array(start + ends - np.array(sizes)), pa.array(sizes, pa.int64()),
                           pa.array([zlib.crc32(t.tobytes()) for t in texts], pa.int64())]
                if keep_ids:
                    columns.append(pa.array([t.astype(np.int64) for t in texts], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids
    return parts.join(starts, ["shard", "part"]).select("start", "doc_ids", "sizes", "n_ids", "bits", "checkpoints").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * keep_ids)


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to a token file in the shared folder, and list what it holds.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, folder, "documents"), file, out)
    return read_tokens(spark, out, keep_ids=False)
