"""A prefix trie of conversations: what they share, and what sharing their prefixes saves.

1.  Each turn becomes a short code, a hash of role and text that ends with the text's
    size in bytes, and each conversation the string of its codes.  Conversations with
    equal strings form one entry with its members.
2.  The entries are put in order and dealt into range shards.  A shard's codes get
    small numbers, in order, and its entries go into a ternary search tree, the middle
    one first, which keeps the tree balanced.  One pass over the tree, children before
    parents, adds up members, leaves and savings.
3.  Only the nodes on the border of two shards lie in both.  Every shard knows how many
    turns its first and last entries share with its neighbours, and counts nothing that
    the neighbour counts, so the parts of a border node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .corpus import cut, whole_groups

CODE = 16             # bytes that stand for a turn, the last four its size
SHARD_TURNS = 1 << 19   # turns after which a shard is closed
RANGE_TURNS = 256     # turns that decide in which partition an entry lies
ROOT = b"\0" * CODE

NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
        "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
        "node": pa.binary(), "parent": pa.binary()}
NODE_DDL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
            "saved_tokens bigint, ends_sha256 string, node binary, parent binary")
NO_ENDS = hashlib.sha256(b"").hexdigest()


class TernaryTree:
    """A trie whose nodes keep their children in binary search trees."""

    def __init__(self):
        self.symbol, self.lower, self.higher, self.first, self.parent = [-1], [0], [0], [0], [0]

    def insert(self, word: list[int]) -> list[int]:
        """Add a word; returns the nodes on its path, the root first."""
        symbol, lower, higher, first = self.symbol, self.lower, self.higher, self.first
        path, node = [0], 0
        for letter in word:
            links, at = first, node
            child = first[node]
            while child and symbol[child] != letter:
                links = lower if letter < symbol[child] else higher
                at, child = child, links[child]
            if not child:
                child = links[at] = len(symbol)
                symbol.append(letter)
                lower.append(0)
                higher.append(0)
                first.append(0)
                self.parent.append(node)
            node = child
            path.append(node)
        return path


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle before what lies on either side of it."""
    waiting = [(0, n)]
    while waiting:
        lo, hi = waiting.pop()
        if lo < hi:
            middle = (lo + hi) // 2
            yield middle
            waiting += [(lo, middle), (middle + 1, hi)]


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two entries share; -1 if there is no such neighbour."""
    if a is None or b is None:
        return -1
    lo, hi = 0, min(len(a), len(b)) // CODE
    while lo < hi:
        middle = (lo + hi + 1) // 2
        lo, hi = (middle, hi) if a[:middle * CODE] == b[:middle * CODE] else (lo, middle - 1)
    return lo


def shard_nodes(entries: list[tuple[bytes, int, int, str]], before: int, after: int) -> pa.RecordBatch:
    """The nodes of one shard: entries in order as (codes, members, smallest member, digest of members).

    ``before`` and ``after`` tell how many turns the first and the last entry share
    with the neighbouring shards.  Nodes in both have a name in ``node``; a node whose
    parent has one names it in ``parent`` instead of a parent_conv_id.
    """
    words = [[codes[i:i + CODE] for i in range(0, len(codes), CODE)] for codes, *_ in entries]
    alphabet = sorted({code for word in words for code in word})
    number = {code: i for i, code in enumerate(alphabet)}
    tree = TernaryTree()
    paths: dict[int, list[int]] = {}
    ends: dict[int, int] = {}
    for i in middle_first(len(words)):
        path = tree.insert([number[code] for code in words[i]])
        ends[path[-1]] = i
        if i in (0, len(words) - 1):
            paths[i] = path
    size = len(tree.symbol)
    members, smallest = [0] * size, [None] * size
    children, leaves, saved, depth = [0] * size, [0] * size, [0] * size, [0] * size
    for node, i in ends.items():
        _, members[node], smallest[node], _ = entries[i]
    head, tail = paths[0], paths[len(words) - 1]
    counted_before = set(head[:before + 1])
    names = {0: ROOT}
    for path, shared in ((head, before), (tail, after)):
        for up, node in zip(path[:shared], path[1:shared + 1]):
            names[node] = hashlib.blake2b(names[up] + alphabet[tree.symbol[node]], digest_size=CODE).digest()
    goes_on = tail[-1] if after == len(tail) - 1 else -1  # the next shard has children of this node
    parent, symbol = tree.parent, tree.symbol
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
    for node in range(size - 1, -1, -1):  # a child is always younger than its parent
        new = node not in counted_before
        if not tree.first[node] and node != goes_on:
            leaves[node] = 1
        if node:
            up = parent[node]
            saved[node] += (members[node] - new) * int.from_bytes(alphabet[symbol[node]][-4:])
            members[up] += members[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    shas = [NO_ENDS] * size
    for node, i in ends.items():
        shas[node] = entries[i][3]
    columns = [smallest, depth, [smallest[up] if node and up not in names else None for node, up in enumerate(parent)],
               members, children, leaves, saved, shas, [names.get(node) for node in range(size)],
               [names.get(up) if node else None for node, up in enumerate(parent)]]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, NODE.values())), list(NODE))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order of conversation and turn -> the codes of each conversation as one string."""
    for table, ranges in whole_groups(batches, "conv_id"):
        ids = table["conv_id"].to_numpy()
        codes = table["code"].to_pylist()
        strings = [b"".join(code for code in codes[a:b] if code) for a, b in ranges]
        yield pa.RecordBatch.from_arrays([pa.array([int(ids[a]) for a, _ in ranges]), pa.array(strings, pa.binary())],
                                         ["conv_id", "codes"])


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations in order of codes and id -> one row for equal ones, with the digest of their ids."""
    def rows() -> Iterator[tuple[bytes, int, int, str]]:
        current, n, first, digest = None, 0, 0, None
        for batch in batches:
            for codes, conv in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if codes != current:
                    if n:
                        yield current, n, first, digest.hexdigest()
                    current, n, first, digest = codes, 0, conv, hashlib.sha256()
                digest.update(b",%d" % conv if n else b"%d" % conv)
                n += 1
        if n:
            yield current, n, first, digest.hexdigest()

    waiting: list = []
    for row in rows():
        waiting.append(row)
        if len(waiting) == 1000:
            yield _entry_batch(waiting)
            waiting = []
    if waiting:
        yield _entry_batch(waiting)


def _entry_batch(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(map(pa.array, zip(*rows), [pa.binary(), pa.int64(), pa.int64(), pa.string()])),
        ["codes", "members", "smallest", "ends"])


def _shards(most_turns: int):
    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One partition of ordered entries, cut into shards of a bounded number of turns."""
        shard: list[tuple[bytes, int, int, str]] = []
        turns, before, outside = 0, -1, -1
        for batch in batches:
            for codes, members, smallest, ends, left, right in zip(*(c.to_pylist() for c in batch.columns)):
                if not shard:
                    before = left
                if turns >= most_turns:
                    after = shared_turns(shard[-1][0], codes)
                    yield shard_nodes(shard, before, after)
                    shard, turns, before = [], 0, after
                shard.append((codes, members, smallest, ends))
                turns += len(codes) // CODE + 1
                outside = right
        if shard:
            yield shard_nodes(shard, before, outside)
    return nodes


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a sequence of first turns; two turns are equal if role and text are, a
    null counting as empty.  Columns: conv_id, the smallest conversation that starts with
    it; depth; parent_conv_id; n_convs; n_children; n_leaves in the subtree; saved_tokens,
    the bytes of text that its subtree holds once instead of once per conversation;
    ends_sha256, over the ascending ids of the conversations that end here.

    Turns are taken in order of ``turn``, null first, equal ones in order of their hash,
    repeated ones as often as they occur.  Rows without conv_id are left out.
    ``conversations`` (conv_id) may name more conversations; those without turns end at
    the root.  Without any conversation there is no node.  ``shard_turns`` bounds what one
    tree holds, beyond the conversation that fills it; it doesn't change the result.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = F.concat(F.unhex(F.substring(F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text)), 1, 2 * CODE - 8)),
                    F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    coded = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"), F.col("turn"), code.alias("code"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct(),
                                  allowMissingColumns=True)
    strings = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "code").select("conv_id", "code") \
        .mapInArrow(_conversations, "conv_id bigint, codes binary")
    entries = strings.select(F.md5("codes").alias("of"), "codes", "conv_id").repartition("of") \
        .sortWithinPartitions("of", "codes", "conv_id") \
        .mapInArrow(_entries, "codes binary, members bigint, smallest bigint, ends string")
    start = F.substring("codes", 1, RANGE_TURNS * CODE)
    dealt = cut(entries.withColumn("_start", start).repartitionByRange("_start").sortWithinPartitions("codes").drop("_start")
                .withColumn("shard", F.spark_partition_id()))

    # One row per partition: how far its ends agree with its neighbours.
    lap = F.udf(shared_turns, "int")
    order = Window.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("codes").alias("lo"), F.max("codes").alias("hi")) \
        .select("shard", lap("lo", F.lag("hi").over(order)).alias("before"), lap("hi", F.lead("lo").over(order)).alias("after"))
    parts = cut(dealt.join(F.broadcast(edges), "shard").select("codes", "members", "smallest", "ends", "before", "after")
                .mapInArrow(_shards(shard_turns), NODE_DDL))

    inner = parts.where("node IS NULL")
    border = parts.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    names = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    columns = [c for c in NODE if c not in ("node", "parent")]
    below = inner.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(border, allowMissingColumns=True) \
        .join(names, "parent", "left").withColumnRenamed("_parent", "parent_conv_id")
    return inner.where("parent IS NULL").select(*columns).unionByName(below.select(*columns))
