"""The conversation trie against a plain loop over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feuillet.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, note string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    parents = {node[:-1] for node in members if node}
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 5, 40, 1 << 19])
def test_any_shards_give_the_plain_trie(spark, shard_turns):
    # Made-up turns: few different ones, so that conversations share prefixes and many are equal.
    rnd = random.Random(shard_turns)
    said = [("user", "hé"), ("assistant", "hé"), ("", ""), ("user", "no " * 50), ("user", "x")]
    conversations = {c: [rnd.choice(said) for _ in range(rnd.choice([0, 1, 2, 3, 6]))] for c in range(150)}
    conversations |= {1000 + c: [said[0]] * 4 for c in range(60)} | {2000: [said[4]] * 700, 2001: [said[4]] * 650}
    rows = [(c, i, role or None, text or None, "kept out") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_turns).drop("node", "parent").collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {tuple(r) for r in got} == plain_trie(conversations)


def test_missing_ids_repeated_turns_and_empty_tables(spark):
    # Made-up rows: no conversation id, a turn without number, a turn sent twice.
    rows = [(None, 0, "user", "a", ""), (7, None, "user", "first", ""), (7, 1, "user", "b", ""), (7, 1, "user", "b", "")]
    got = {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_trie({7: [("user", "first"), ("user", "b"), ("user", "b")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
