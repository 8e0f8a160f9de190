"""Near-duplicate documents by a chosen-path set similarity join.

1.  Each text becomes its set of word shingles; a document keeps the set's size,
    a hash of the whole set and a signature of minwise hashes.  Documents with
    equal sets form one class with one representative.
2.  Representatives are branched in several independent trees.  A node picks a
    few places of the signature and sends each document to one child per picked
    place, named by the value there, so documents meet in a child with a chance
    equal to their similarity.  Nodes of one document are dropped, small ones
    are compared in full, and large ones branch again.  A large node whose
    members all resemble its first one is a single bunch and is closed.
3.  These comparisons use the signatures and a limit well below the wanted
    similarity.  They yield bunches of documents, and only for those are the
    full sets compared, in blocks; the links found there are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .components import components
from .corpus import cut, read_table, whole_groups
from .words import distinct, mix, shingle_hashes, slices, text_bytes, word_hashes

PLACES = 64      # minwise hashes of a signature
TREES = 4
BRANCHES = 3     # children that a document enters from a root, and one less below
STEPS = 2        # places that name a child of a root, and one more below, so that large nodes shrink fast
SMALL = 1024     # documents that a node compares in full
BLOCK = 1024     # documents of a bunch whose full sets one task compares with another block
# Signatures of 64 places put a pair of similarity 0.8 or more at 0.55 or less once in 10,000 pairs or less.
MARGIN = 0.25

_FACTORS = np.random.default_rng(5).integers(1, 2**62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of a slice of texts at a time, and their offsets."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        at = offsets[first:last + 1] - offsets[first]
        yield distinct(*shingle_hashes(*word_hashes(data[offsets[first]:offsets[last]], at), size))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_hash and signature of every row; nulls where a set is empty."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, offsets in _sets(batch.column(1), size):
                n = np.diff(offsets)
                full = n > 0
                starts = offsets[:-1][full]
                places = np.zeros((len(n), PLACES), np.int32)
                whole = np.zeros(len(n), np.uint64)
                if len(starts):
                    whole[full] = np.add.reduceat(mix(values), starts) * np.uint64(31) + n[full].astype(np.uint64)
                    for k, factor in enumerate(_FACTORS):
                        h = values * factor
                        h ^= h >> np.uint64(32)
                        least = np.minimum.reduceat(h * np.uint64(0x9E3779B97F4A7C15), starts)
                        places[full, k] = (least >> np.uint64(7)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(n)), pa.array(n), pa.array(whole.view(np.int64), mask=~full),
                    pa.array(list(places), pa.list_(pa.int32()), mask=~full)],
                    ["doc_id", "n_shingles", "set_hash", "signature"])
                at += len(n)

    return docs.selectExpr("CAST(doc_id AS bigint) doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_hash bigint, signature array<int>")


def stars(near: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every id to the smallest one it is joined with, directly or not.

    ``ids`` ascend and ``near`` is a symmetric matrix that is true on the diagonal.
    """
    label = np.arange(len(ids))
    while True:
        least = np.where(near, label, len(ids)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _alike(signature: np.ndarray) -> np.ndarray:
    """Number of equal places for each pair of rows."""
    equal = np.zeros((len(signature),) * 2, np.uint8)
    for place in signature.T:
        equal += place[:, None] == place[None, :]
    return equal


def candidate_links(signed: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all documents (id, signature) that may be similar."""
    enough = int(PLACES * (similarity - MARGIN))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by node and id."""
        for table, nodes in whole_groups(batches, "node"):
            ids = table["id"].to_numpy()
            places = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES)
            found = [stars(_alike(places[a:b]) >= enough, ids[a:b]) for a, b in nodes if b - a > 1]
            a, b = (np.concatenate(x) for x in zip(*found)) if found else (ids[:0], ids[:0])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    signed = signed.select("id", "signature")
    frontier = signed.withColumn("node", F.explode(F.array(*[F.lit(t).cast("long") for t in range(TREES)])))
    found = None
    steps, branches = STEPS, BRANCHES
    while True:
        # A node's own hash picks the places, so all of its members agree on them.
        place = lambda j, k: (F.pmod(F.xxhash64("node", F.lit(j), F.lit(k)), F.lit(PLACES)) + 1).cast("int")
        child = lambda j: F.xxhash64("node", F.lit(j), *[F.element_at("signature", place(j, k)) for k in range(steps)])
        children = frontier.select("id", F.explode(F.array_distinct(F.array(*map(child, range(branches))))).alias("node"))
        sizes = children.groupBy("node").agg(F.count("*").alias("members"), F.min("id").alias("first")).where("members > 1")
        rows = cut(children.join(sizes, "node").join(signed, "id"))
        small = rows.where(F.col("members") <= SMALL).select("node", "id", "signature") \
            .repartition("node").sortWithinPartitions("node", "id").mapInArrow(compare, "a bigint, b bigint")
        found = small if found is None else found.union(small)
        large = rows.where(F.col("members") > SMALL)
        if large.isEmpty():
            return found
        firsts = large.where("id = first").select("node", F.col("signature").alias("model"))
        same = F.aggregate(F.zip_with("signature", "model", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
        large = cut(large.join(firsts, "node").withColumn("near", same >= enough).drop("model"))
        found = found.union(large.where("near").select(F.col("id").alias("a"), F.col("first").alias("b")))
        mixed = large.groupBy("node").agg(F.min("near").alias("one")).where("NOT one").select("node")
        frontier = large.join(mixed, "node").select("id", "signature", "node")
        steps, branches = STEPS + 1, BRANCHES - 1


def exact_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join what is truly similar inside each bunch (bunch, id, text, members)."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, offsets in _sets(batch.column(3), size):
                blobs = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(at, len(blobs)) for k in range(3)), pa.array(blobs, pa.binary())],
                    ["bunch", "id", "members", "shingles"])
                at += len(blobs)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        parts = [np.frombuffer(b, np.uint64) for b in group["shingles"]]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        owner = np.repeat(np.arange(len(parts)), sizes)
        _, column, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        order = np.argsort(column[shared], kind="stable")
        owner, column = owner[shared][order], column[shared][order]
        column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
        common = np.zeros((len(parts),) * 2, np.float32)
        width = 4096
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [first, first + width])
            has = np.zeros((len(parts), width), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            common += has @ has.T
        both = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
        near = 100 * common.astype(np.int64) >= percent * both
        np.fill_diagonal(near, True)
        a, b = stars(near, group["id"].to_numpy())
        return pd.DataFrame({"a": a, "b": b})

    # A large bunch is dealt into blocks, and every two of its blocks meet in one group.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return members.select("bunch", "id", "members", "text") \
        .mapInArrow(sets, "bunch bigint, id bigint, members bigint, shingles binary") \
        .withColumn("meeting", F.explode(meetings)) \
        .groupBy("bunch", "meeting").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Two documents are linked if they share at least ``percent`` in a hundred of
    the distinct shingles they have together.  component_id is the smallest
    doc_id reachable over links and kept marks that document.  A text of fewer
    words than a shingle is one shingle; one without words, or a null, is linked
    with nothing.  Rows that repeat a doc_id share its component.
    """
    ship_package(docs.sparkSession)
    signed = cut(signatures(docs, shingle))
    classes = signed.where("set_hash IS NOT NULL").groupBy("set_hash") \
        .agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("r")) \
        .select("set_hash", F.col("r.doc_id").alias("id"), F.col("r.signature").alias("signature"))
    classes = cut(classes)
    bunches = components(candidate_links(classes, percent / 100)).withColumnRenamed("component", "bunch")
    sizes = bunches.groupBy("bunch").agg(F.count("*").alias("members"))
    texts = docs.selectExpr("CAST(doc_id AS bigint) id", "text").where("text IS NOT NULL")
    members = bunches.join(sizes, "bunch").join(texts, "id")
    found = components(exact_links(members, shingle, percent))
    of_class = classes.select("set_hash", "id").join(found, "id", "left") \
        .select("set_hash", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_hash").join(of_class, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)
