"""The conversation trie against one built in plain Python; all chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from emporia.llm import prefix_trie
from emporia.llm.prefix_trie import conversation_trie, end_digests


def plain_trie(conversations):
    """(conv_id, depth): parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ids that end there."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, words = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        words[node] = own + sum(words[c] for c in below)
    return {(min(ids), len(node)): (
        min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], words[node],
        ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))) for node, ids in members.items()}


def found_trie(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS node", "2 AS depth")
    if ids is not None:
        ids = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    nodes, ends = conversation_trie(turns.repartition(3), ids)
    digests = {bytes(r.node): r.ends_sha256 for r in end_digests(ends).collect()}
    none = hashlib.sha256(b"").hexdigest()
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                                    digests.get(bytes(r.node), none)) for r in rows}
    assert len(found) == len(rows)
    return found


def hashed(trie):
    return {k: (*v[:-1], hashlib.sha256(v[-1].encode()).hexdigest()) for k, v in trie.items()}


def test_matches_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LONG", 3)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    rng = random.Random(5)
    texts = ["hello there", "how are you today", "", "fine"]
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(6))]
                     for i in rng.sample(range(-40, 400), 150)}
    conversations |= {1000 + i: [("user", "a shared opening")] + [("user", f"turn {k} of {i % 3}") for k in range(14)] for i in range(6)}
    rows = [(i, t, *turn) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    assert found_trie(spark, rows, conversations) == hashed(plain_trie(conversations))


def test_order_nulls_and_repeats(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (2, 0, "", "a"), (2, 1, "user", ""), (2, 2, "user", "c"),
            (None, 0, "user", "lost"), (3, 0, "user", "x"), (3, 0, "user", "x"), (4, 0, "userx", ""), (5, 0, "user", "x")]
    expected = plain_trie({1: [("", "a"), ("user", ""), ("user", "c")], 2: [("", "a"), ("user", ""), ("user", "c")],
                           3: [("user", "x")] * 2, 4: [("userx", "")], 5: [("user", "x")], 6: []})
    assert found_trie(spark, rows, [1, 6, None]) == hashed(expected)


def test_long_conversations_need_few_levels(spark):
    rows = [(i, t, "user", f"turn {t} {'again' if i < 3 or t < 2 else i}") for i in range(4) for t in range(400)]
    conversations = {i: [(r, t) for j, _, r, t in rows if j == i] for i in range(4)}
    assert found_trie(spark, rows) == hashed(plain_trie(conversations))


def test_busy_parents_and_empty_tables(spark):
    rows = [(i, t, "user", "start" if not t else f"reply {i}") for i in range(1500) for t in range(2)]
    found = found_trie(spark, rows)
    assert len(found) == 1502 and found[0, 1][:5] == (0, 1500, 1500, 1500, 1499)
    assert all(found[i, 2][:5] == (0, 1, 0, 1, 0) for i in range(1500))
    assert found_trie(spark, []) == {}
    assert found_trie(spark, [], [3, 2])[2, 0][:5] == (None, 2, 0, 1, 0)
