import random

import pytest
from pyspark.sql import functions as F

from skillscope.llm import prefix_trie
from skillscope.llm.list_ranking import sums_before


def brute(turns, more=()):
    """The trie as a dictionary from beginnings to facts, and the end of every conversation."""
    conversations = {c: [] for c in more}
    for row in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        conversations.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    members = {}
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    below = lambda top: [n for n in members if n[:len(top)] == top]
    childless = lambda top: len(below(top)) == 1
    cost = lambda n: (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0
    nodes = {(min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), sum(len(b) == len(n) + 1 for b in below(n)),
              sum(childless(b) for b in below(n)), sum(map(cost, below(n)))) for n, ids in members.items()}
    return nodes, {c: (min(members[tuple(said)]), len(said)) for c, said in conversations.items()}


def made(seed):
    """Short talks of few different words, so that many begin alike; made up for the test."""
    draw = random.Random(seed)
    return [(c, turn if draw.random() > 0.1 else None, draw.choice(["user", "user", None]), draw.choice(["a", "bé", "", None]))
            for c in range(-3, 40) for turn in range(draw.randrange(1, 7))]


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("short_list, block", [(20_000, 1024), (10, 2)])
def test_equals_a_trie_built_in_memory(spark, monkeypatch, short_list, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    turns = made(short_list)
    trie = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(77,), (78,), (1,)], "conv_id long"), short_list=short_list)
    nodes = trie.nodes.collect()
    expected, ends = brute(turns, (77, 78))
    found = [(n.conv_id, n.depth, n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved) for n in nodes]
    assert set(found) == expected and len(found) == len(expected)
    place = {n.node: (n.conv_id, n.depth) for n in nodes}
    assert {r.conv_id: place[r.node] for r in trie.ends.collect()} == ends
    arcs = {n.node: (n.enter, n.leave) for n in nodes}
    assert sorted(x for pair in arcs.values() for x in pair) == list(range(2 * len(nodes)))
    assert all(arcs[n.parent][0] < n.enter < n.leave < arcs[n.parent][1] for n in nodes if n.parent is not None)


def test_no_conversations_have_no_nodes(spark):
    trie = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_the_size_of_a_turn_can_be_given_and_other_columns_do_no_harm(spark):
    turns = spark.createDataFrame([(1, 0, "user", "abc", 5), (2, 0, "user", "abc", 6)], f"{SCHEMA}, node int")
    root = prefix_trie.prefix_trie(turns, size=F.lit(10)).nodes.where("depth = 0").first()
    assert (root.n_convs, root.n_leaves, root.saved) == (2, 1, 10)


@pytest.mark.parametrize("short_list", [1000, 5])
def test_sums_along_several_lists(spark, short_list):
    order = random.Random(1).sample(range(100), 100)
    lists = [order[:60], order[60:99], order[99:]]
    rows = [(x, nxt, x == ids[0], 1, x) for ids in lists for x, nxt in zip(ids, [*ids[1:], None])]
    found = sums_before(spark.createDataFrame(rows, "id long, next long, first boolean, place long, total long"), ["place", "total"], short_list)
    assert {(r.id, r.place, r.total) for r in found.collect()} == {(x, i, sum(ids[:i])) for ids in lists for i, x in enumerate(ids)}
