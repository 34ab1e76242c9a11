import hashlib
import random
from collections import defaultdict

import pytest

from procurelake.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """Nodes by comparing whole sequences of turns."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    out = []
    for node, ids in members.items():
        children = [other for other in below[node] if len(other) == len(node) + 1]
        ending = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        out.append((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children),
            sum(len(below[other]) == 1 for other in below[node]),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below[node] if other),
            hashlib.sha256(ending.encode()).hexdigest()))
    return out


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[1], r[0], r[7]))


@pytest.mark.parametrize("turns_per_range", [500_000, 7])
def test_matches_brute_force(spark, monkeypatch, turns_per_range):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_RANGE", turns_per_range)
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", 3)
    pick = random.Random(5)
    # Made-up turns; few different ones, so that many conversations agree.
    conversations = {i: [(pick.choice("ua"), "x" * pick.randint(0, 2)) for _ in range(pick.randint(1, 6))] for i in range(90)}
    conversations |= {i: [("u", "hello"), ("a", "again")] for i in range(200, 260)}
    conversations |= {300: [("u", "long")] * 40, 301: [("u", "long")] * 41}
    rows = [(i, n, role, text, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert _sorted(found.collect()) == _sorted(brute_force(conversations))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(empty).count() == 0
    ids = spark.createDataFrame([(5,), (5,), (3,), (None,)], "conv_id long")
    only_root = conversation_trie.prefix_trie(empty, ids).collect()
    assert [tuple(r) for r in only_root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
    rows = [(1, 2, "u", "later", None), (1, None, None, None, None), (1, None, None, None, None),
            (2, 0, "", "", None), (None, 1, "u", "nobody's", None)]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    expected = brute_force({1: [("", ""), ("", ""), ("u", "later")], 2: [("", "")], 3: [], 5: []})
    assert _sorted(found.collect()) == _sorted(expected)


def test_tree_is_balanced():
    tree = conversation_trie.TernaryTree()
    nodes = [tree.insert([n]) for n in conversation_trie.medians(1000)]
    assert sorted(conversation_trie.medians(1000)) == list(range(1000)) and len(set(nodes)) == 1000
    level, depth = [tree.child[0]], 0
    while level:
        level = [n for node in level for n in (tree.lower[node], tree.higher[node]) if n]
        depth += 1
    assert depth == 10
