"""The trie of conversations against one kept in dictionaries. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from usersnap.llm import conversation_trie

LAST = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_trie_equals_one_of_dictionaries(spark):
    draw = random.Random(3)
    conversations = {k: [(draw.choice(["user", ""]), " ".join(["so"] * draw.randint(0, 2))) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))] for k in range(-3, 120)}
    for k in range(120, 150):
        conversations[k] = conversations[k - 60] + [("user", "and then")] * draw.randint(0, 12)
    rows = [(c, None if d == 0 else d, r or None, t or None, "other") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5, None]], "conv_id long")
    got = conversation_trie.conversation_trie(turns, ids)
    assert got.columns == LAST
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected(conversations), key=str)


def test_no_conversations_and_only_empty_ones(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.conversation_trie(turns).count() == 0
    ids = spark.createDataFrame([(4,), (7,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie.conversation_trie(turns, ids).collect()] == expected({4: [], 7: []})
