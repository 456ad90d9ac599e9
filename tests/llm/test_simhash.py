"""Fingerprints against the definition, links and groups against comparing every pair."""

import random
import re

import numpy as np
import xxhash

from skillscope.llm import simhash
from skillscope.llm.components import components

SCHEMA = "doc_id long, text string, print string"


def plain_fingerprint(text, n=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most=2):
    """The smallest index reachable from each."""
    root = list(range(len(prints)))
    while True:
        new = [min(root[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= most) for i in range(len(prints))]
        if new == root:
            return root
        root = new


def texts(seed, n=120):
    rng = random.Random(seed)
    words = [f"Wort{i}é" for i in range(300)]
    out = [None, "", " \n", "one", "one two", "A b C\x0bd", "one"]
    while len(out) < n:
        base = [rng.choice(words) for _ in range(rng.randint(1, 400))]
        out.append(" ".join(base))
        base[rng.randrange(len(base))] = "changed"
        out += [" ".join(base), out[-1]]
    return out


def test_groups_equal_comparing_every_pair(spark):
    rows = list(enumerate(texts(1)))
    prints = [plain_fingerprint(t) for _, t in rows]
    got = simhash.near_groups(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: r.print % 2**64 for r in got} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(plain_groups(prints))) and len(got) == len(rows)


def close_numbers(seed, n):
    rng = random.Random(seed)
    out = [rng.getrandbits(64) for _ in range(n)] + [0, 2**64 - 1]
    for _ in range(2 * n):
        x = rng.choice(out)
        for _ in range(rng.randint(1, 4)):
            x ^= 1 << rng.randrange(64)
        out.append(x)
    return np.unique(np.array(out, np.uint64))


def test_trie_finds_every_pair_once(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    prints = close_numbers(2, 100)
    for most in (0, 1, 2, 3):
        got = [(int(min(p)), int(max(p))) for i, j in simhash.near_pairs(prints, 0, 0, 0, most) for p in zip(i, j)]
        want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                if int(prints[i] ^ prints[j]).bit_count() <= most}
        assert set(got) == want and len(got) == len(want)


def test_links_between_top_nodes_join_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_SIZE", 10)
    prints = close_numbers(3, 80)
    rows = [(int(p),) for p in prints.view(np.int64)]
    links = simhash.near_links(spark.createDataFrame(rows, "print long"), 2)
    roots = {r.node: r.root for r in components(links).collect()}
    groups = {}
    for (p,), g in zip(rows, plain_groups([int(p) for p in prints])):
        groups.setdefault(g, set()).add(roots.get(p, p))
    assert all(len(x) == 1 for x in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_components_of_long_chains_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(60)]
    random.Random(4).shuffle(chain)
    links = spark.createDataFrame(chain + [(5, 5), (3, 4), (100, 90), (90, 100), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 61)} | {(100, 90)}


def test_empty_table(spark):
    assert simhash.near_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fingerprints_that_begin_alike_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_SIZE", 20)
    shared = np.uint64(0b1011 << 60 | 0b1001 << 44)  # the first 20 bits
    prints = np.unique(close_numbers(6, 150) >> np.uint64(20) | shared)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    nodes = simhash.top_nodes(rows)
    assert len(nodes) > len(prints) / 20 and min(depth for depth, _ in nodes) > 20
    assert all(sum(int(p) >> (64 - depth) == node for p in prints) <= 20 for depth, node in nodes)
    groups = simhash.paired_nodes(rows, nodes, 2).groupBy("left_node", "right_node").count().collect()
    assert max(r["count"] for r in groups) <= 40
    roots = {r.node: r.root for r in components(simhash.near_links(rows, 2)).collect()}
    found = {}
    for p, g in zip(prints.view(np.int64).tolist(), plain_groups([int(p) for p in prints])):
        found.setdefault(g, set()).add(roots.get(p, p))
    assert all(len(x) == 1 for x in found.values()) and len(set.union(*found.values())) == len(found)


def test_each_fingerprint_is_compared_in_as_many_places_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_SIZE", 20)
    handed_on = []
    paired = simhash.paired_nodes
    monkeypatch.setattr(simhash, "paired_nodes", lambda *a: handed_on.append(paired(*a)) or handed_on[-1])
    for n in (30, 1500):
        prints = close_numbers(7, n)
        handed_on.clear()
        simhash.near_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long"), 2)
        assert sum(rows.count() for rows in handed_on) == 3 * len(prints)


def test_links_where_many_share_a_block_of_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_SIZE", 10)
    for place in (0, 21, 43):
        low = close_numbers(8 + place, 60) >> np.uint64(21)
        prints = np.unique(low << np.uint64(place) | low >> np.uint64(64 - place) if place else low)
        rows = [(int(p),) for p in prints.view(np.int64)]
        roots = {r.node: r.root for r in components(simhash.near_links(spark.createDataFrame(rows, "print long"), 2)).collect()}
        groups = {}
        for (p,), g in zip(rows, plain_groups([int(p) for p in prints])):
            groups.setdefault(g, set()).add(roots.get(p, p))
        assert all(len(x) == 1 for x in groups.values()) and len(set.union(*groups.values())) == len(groups)
