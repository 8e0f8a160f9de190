"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by random signs and fast Hadamard transforms; the largest
coordinate with its sign names the corner of the cross-polytope that a vector
lies next to.  Two turns make one bucket, and each vector also visits buckets of
its next-best corners.  Vectors that meet in a bucket are compared exactly.

Equal vectors are one class from the start.  A large bucket is dealt into
blocks that meet two by two, and a pair is counted only in the first table where
it meets, so no list of pairs is ever written: a task returns the number of
partners of each vector and the links that join them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .components import components
from .corpus import cut, read_table, whole_groups
from .near_duplicates import stars

TABLES = 6
PROBES = 2      # corners tried for each of the two turns
BLOCK = 1024    # vectors of a bucket that one task compares with another block


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def corners(unit: np.ndarray, seed: int, probes: int) -> np.ndarray:
    """The nearest corners of a randomly turned cross-polytope, best first."""
    width = max(8, 1 << (unit.shape[1] - 1).bit_length())
    turned = np.zeros((len(unit), width))
    turned[:, :unit.shape[1]] = unit
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for s in signs:
        turned = hadamard(turned * s)
    best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
    return 2 * best + (np.take_along_axis(turned, best, 1) < 0)


def buckets(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers of each vector, rows x tables x probes squared."""
    out = []
    for table in range(tables):
        a, b = (corners(unit, 2 * table + turn, probes) for turn in range(2))
        out.append((a[:, :, None] * (4 * unit.shape[1] + 16) + b[:, None, :]).reshape(len(unit), -1))
    return np.stack(out, axis=1).astype(np.int32)


def _unit(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length 1 in double precision; all vectors have the same dimension."""
    x = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(x), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def link_vectors(vectors: DataFrame, least: float = 0.98, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row (vec_id, embedding, label).

    Vectors are linked if their labels are equal and not null, they have the
    same dimension and their cosine is at least ``least``.  A vector that is
    null, empty or all zero, or has a null or non-finite part, is linked with
    nothing.  n_links counts the other vectors linked directly, component_id is
    the smallest vec_id reachable, and kept marks that vector.
    """
    ship_package(vectors.sparkSession)
    whole = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.coalesce(F.exists(whole, lambda x: x != 0), F.lit(False)) \
        & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # 0.0 and -0.0 are one value, so adding 0.0 makes equal vectors equal in every bit.
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.when(usable, F.transform(whole, lambda x: x + 0.0)).alias("v"))
    rows = rows.withColumn("class", F.when(F.col("v").isNotNull(), F.sha2(F.concat_ws(
        ",", F.col("label").cast("string"), F.transform("v", lambda x: x.cast("string"))), 256)))
    classes = cut(rows.where("v IS NOT NULL").groupBy("class").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v"))
        .withColumn("size", F.size("v")))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).to_numpy()
            for width in np.unique(size):
                part = batch.filter(pa.array(size == width))
                codes = buckets(_unit(part.column(3)), tables, probes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], part.column(2), pa.array(list(codes.reshape(len(part), -1)), pa.list_(pa.int32()))],
                    ["id", "label", "size", "codes"])

    coded = classes.select("id", "label", "size", "v").mapInArrow(
        hashed, "id bigint, label bigint, size int, codes array<int>")
    spots = coded.select("id", "label", "size", F.posexplode("codes").alias("at", "code")) \
        .select("id", F.xxhash64("label", "size", F.floor(F.col("at") / probes ** 2), "code").alias("bucket"),
                F.floor(F.col("at") / probes ** 2).cast("int").alias("table"), "code").distinct()
    full = spots.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    met = spots.join(full, "bucket").withColumn("block", own).withColumn("meeting", F.explode(meetings)) \
        .select("id", "table", "code", "block", F.xxhash64("bucket", "meeting").alias("meeting")) \
        .join(classes.select("id", "copies", "v"), "id").join(coded.select("id", "codes"), "id")

    def counted_here(codes: np.ndarray, a: np.ndarray, b: np.ndarray, table: int, code: int) -> np.ndarray:
        """Whether this is the first bucket that the vectors a and b share."""
        shared = codes[a, :table + 1, :, None] == codes[b, :table + 1, None, :]
        before = shared[:, :table].any(axis=(1, 2, 3))
        lowest = np.where(shared[:, table].any(axis=2), codes[a, table], np.iinfo(np.int32).max).min(axis=1)
        return ~before & (lowest == code)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by meeting and id."""
        for group, meetings in whole_groups(batches, "meeting"):
            ids, table, code, block, copies = (group[c].to_numpy() for c in ("id", "table", "code", "block", "copies"))
            codes = group["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), tables, -1)
            sizes = np.diff(group["v"].combine_chunks().offsets.to_numpy())
            found = []
            for a, b in meetings:
                if b - a < 2 or sizes[a:b].min() != sizes[a:b].max():
                    continue
                unit = _unit(group["v"].slice(a, b - a))
                near = unit @ unit.T >= least
                np.fill_diagonal(near, False)
                if block[a:b].min() != block[a:b].max():  # pairs inside one block meet in that block's own group
                    near &= block[a:b, None] != block[None, a:b]
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                first = counted_here(codes[a:b], i, j, int(table[a]), int(code[a]))
                partners = np.bincount(i[first], copies[a:b][j[first]], b - a).astype(np.int64)
                np.fill_diagonal(near, True)
                start, end = stars(near, ids[a:b])
                linked = np.flatnonzero(partners)
                found += [(ids[a:b][linked], partners[linked], ids[a:b][linked]), (start, np.zeros(len(start), np.int64), end)]
            columns = [np.concatenate(x) for x in zip(*found)] if found else [ids[:0]] * 3
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "partners", "other"])

    found = cut(met.repartition("meeting").sortWithinPartitions("meeting", "id")
                .mapInArrow(compare, "id bigint, partners bigint, other bigint"))
    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    joined = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    of_class = classes.select("class", "id", "copies").join(partners, "id", "left").join(joined, "id", "left")
    return rows.select("vec_id", "class").join(of_class, "class", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("partners", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label whose cosine is at least 0.98."""
    return link_vectors(read_table(spark, folder, "embeddings"))
