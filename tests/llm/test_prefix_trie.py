"""The trie of conversation openings against a plain version, on made-up turns."""

import hashlib

import numpy as np

from consigna.llm.prefix_trie import prefix_trie


def plain(conversations):
    """All rows of the trie of {conv_id: [(role, text), ...]}, by walking every opening."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    kids = {}
    for node in members:
        if node:
            kids.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, saved = (0 if node in kids else 1), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for k in kids.get(node, []):
            x, y = below(k)
            leaves, saved = leaves + x, saved + y
        return leaves, saved

    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(kids.get(n, [])), *below(n),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def trie(spark, conversations, block):
    rows = [(c, i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(turns, ids, block).collect())


def test_equals_the_plain_version(spark):
    rng = np.random.default_rng(4)
    found = {int(i): [(str(rng.choice(["user", "assistant", ""])), str(rng.choice(["a", "bé", ""], p=[0.6, 0.3, 0.1]))) for _ in range(rng.integers(0, 12))]
             for i in rng.permutation(150)}
    found |= {200 + i: [("user", "same")] * 7 for i in range(40)} | {300: [("user", "same")] * 60, 301: [("user", "same")] * 60, 302: []}
    want = plain(found)
    assert trie(spark, found, 4) == want
    assert trie(spark, found, 1) == want


def test_only_turnless_conversations_and_none(spark):
    assert trie(spark, {5: [], 3: []}, 4) == plain({5: [], 3: []})
    assert trie(spark, {}, 4) == []
