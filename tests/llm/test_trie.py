"""The conversation trie against a plain version; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from docstage.llm.prefix_trie import PrefixTrie, id_digests

SCHEMA = "conv_id long, turn int, role string, text string, box string, path string"


def plain_trie(conversations: dict):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = leaves[start] or 1
        if start:
            saved[start] += (len(members[start]) - 1) * len(start[-1][1].encode())
            children[start[:-1]] += 1
            leaves[start[:-1]] += leaves[start]
            saved[start[:-1]] += saved[start]
    return {(min(m), len(s)): (min(members[s[:-1]]) if s else None, len(m), children[s], leaves[s], saved[s],
                               sorted(c for c in m if len(conversations[c]) == len(s))) for s, m in members.items()}


@pytest.mark.parametrize("container_bytes", [48, 480_000])
def test_nodes_and_members(spark, container_bytes):
    rng = random.Random(5)
    talks = {k: [(rng.choice(["user", ""]), rng.choice(["hi", "héllo", ""])) for _ in range(rng.randrange(7))] for k in range(60)}
    same = [("user", "hi")] * 12
    talks |= {k: list(same) for k in range(100, 140)} | {200: same[:9], 201: same + [("user", "é")]}
    rows = [(k, n, r or None, t or None, "b", "p") for k, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", "b", "p"))
    rng.shuffle(rows)
    trie = PrefixTrie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k, "x") for k in talks], "conv_id long, box string"), container_bytes)
    ends = defaultdict(list)
    for r in trie.members.collect():
        ends[bytes(r.ends)].append(r.conv_id)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
                                  sorted(ends[bytes(r.ends_here)]) if r.ends_here else []) for r in trie.nodes.collect()}
    assert got == plain_trie(talks)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    assert {bytes(r.ends): r.digest for r in id_digests(trie.members).collect()} == {k: digest(v) for k, v in ends.items()}


def test_repeated_rows_and_null_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "again"), (1, 0, "user", "again")]
    trie = PrefixTrie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in trie.nodes.collect()) == [(k, 1, 1) for k in range(4)]


def test_no_conversations(spark):
    assert PrefixTrie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0
