"""The prefix trie and its subtree totals against plain Python. All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

from lodgelink.llm.conversation_trie import STRETCH, prefix_trie
from lodgelink.llm.tree_contraction import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(turns, others=()):
    """Every node of the trie by walking through all conversations."""
    conversations = {c: [] for c in others}
    for conv_id, *turn in turns:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append(turn)
    members, children = defaultdict(set), defaultdict(set)
    whole = {}
    for conv_id, own in conversations.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        whole[conv_id] = tuple((role or "", text or "") for _, role, text in own)
        for depth in range(len(own) + 1):
            members[whole[conv_id][:depth]].add(conv_id)
            if depth:
                children[whole[conv_id][: depth - 1]].add(whole[conv_id][:depth])
    totals, found = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if whole[c] == node)
        parent = min(members[node[:-1]]) if node else None
        found[min(members[node]), len(node)] = (
            parent, len(members[node]), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def trie(spark, turns, others=None):
    ids = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(spark.createDataFrame(turns, SCHEMA), ids).collect()}


def test_shared_starts_nulls_ties_and_conversations_without_turns(spark):
    random.seed(3)
    turns = [(c, t, "ab"[t % 2], random.choice(["yes", "no no", "", None])) for c in range(40) for t in range(random.randrange(1, 6))]
    turns += [(c, t, "a", "hello there") for c in range(9_000, 9_012) for t in range(3)]  # copies over several id ranges
    turns += [(7, None, None, None), (7, 1, "a", "again"), (7, 1, "a", "again"), (None, 1, "a", "lost"), (-5, 0, "a", "yes")]
    others = [*range(45), None]
    assert trie(spark, turns, others) == plain_trie(turns, range(45))


def test_a_long_conversation_beside_short_ones(spark):
    turns = [(1, t, "a", f"turn {t}") for t in range(STRETCH + 200)] + [(2, t, "a", f"turn {t}") for t in range(STRETCH + 100)]
    turns += [(3, t, "a", f"turn {t}") for t in range(5)] + [(3, 5, "b", "other end")]
    assert trie(spark, turns) == plain_trie(turns)


def test_no_conversations(spark):
    assert trie(spark, []) == {}


def test_subtree_totals(spark):
    random.seed(4)
    shapes = [lambda i: i - 1, lambda i: 0, lambda i: random.randrange(max(0, i - 4), i), lambda i: i - 2 if i > 1 else None]
    parent, depth = {}, {}
    for k, above in enumerate(shapes):  # a chain, a star, a random tree and two chains
        for i in range(70):
            up = above(i) if i else None
            parent[100 * k + i] = None if up is None else 100 * k + up
            depth[100 * k + i] = 0 if up is None else depth[100 * k + up] + 1
    expected = {i: i * i for i in parent}
    for i in sorted(parent, key=depth.get, reverse=True):
        if parent[i] is not None:
            expected[parent[i]] += expected[i]
    rows = [(i, p, depth[i], i * i) for i, p in parent.items()]
    found = subtree_totals(spark.createDataFrame(rows, "node long, parent long, depth long, size long"), ["size"]).collect()
    assert len(found) == len(rows) and dict(map(tuple, found)) == expected
