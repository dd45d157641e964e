"""The trie of conversation beginnings against a plain one."""

import hashlib
import random
from collections import defaultdict

import pytest

from crossrate.llm import prefix_trie


def plain_trie(conversations):
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below[n],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def trie(spark, conversations, **more):
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()))


def made_up(size):
    """Invented chats over few texts, so that many begin alike; some have no turn."""
    rng = random.Random(3)
    texts = ["hello there", "", "one two  three", "ok"]
    return {c: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(6))] for c in range(size)}


@pytest.mark.parametrize("least", [1 << 28, 1])
def test_trie_equals_a_plain_one_whatever_the_sketch_proves(spark, monkeypatch, least):
    monkeypatch.setattr(prefix_trie, "LARGEST_SKETCH", least)
    same = {1000 + c: [("user", "copied"), ("assistant", "words")] for c in range(5000)}
    chats = made_up(200) | same
    assert trie(spark, chats) == plain_trie(chats)


def test_null_roles_texts_and_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (2, 9, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = prefix_trie.prefix_trie(turns).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.saved_tokens) for r in found] == [(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 2, 0)]


def test_no_conversations_give_no_rows(spark):
    assert trie(spark, {}) == []
