"""SimHash fingerprints and groups of texts whose fingerprints nearly agree.

Pairs within the allowed number of differing bits are found by walking a binary trie of
the fingerprints against itself: pairs of nodes go down together, carry the bits in which
they differ so far, and end when these exceed the allowance.

Two bits can't touch all of three blocks of bits. So there is a trie for each block, of the
fingerprints turned to begin with it, and its walk starts at nodes that share the whole block.
A fingerprint then goes to one place in each trie, however many fingerprints there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from skillscope.llm.components import components
from skillscope.llm.storage import stored

BITS = 64
SEED = 42

# Most fingerprints below one node of the trie's top, whose pairs one task compares.
NODE_SIZE = 50_000
# Levels of the trie that one pass over the fingerprints counts.
LEVELS = 4
# Node pairs kept at once, and the pairs of fingerprints below which a node pair is compared directly.
FRONTIER = 500_000
DIRECT = 8


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[n:])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The SimHash of a whole text as a signed 64-bit number. Null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_py(), words_per_shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text)


def near_pairs(prints: np.ndarray, top: int, left: int, right: int, most: int, shared: int = 0):
    """Yield arrays (i, j) of positions in sorted ``prints`` that differ in at most ``most`` bits.

    One fingerprint lies below the trie node ``left`` and the other below ``right``, both
    given by their first ``top`` bits. Each pair comes once. Pairs that differ in their first
    ``shared`` bits may be left out.
    """
    def below(node: int) -> tuple[int, int]:
        if not top:
            return 0, len(prints)
        shift = BITS - top
        return (int(np.searchsorted(prints, np.uint64(node << shift))),
                int(np.searchsorted(prints, np.uint64(((node + 1) << shift) - 1), side="right")))

    work = [(top, np.array([[*below(left), *below(right), (left ^ right).bit_count()]], np.int64))]
    while work:
        depth, pairs = work.pop()
        a0, a1, b0, b1, apart = pairs.T
        pairs = pairs[(a0 < a1) & (b0 < b1) & (apart <= most)]
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            work += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        a0, a1, b0, b1, apart = pairs.T
        small = ((a1 - a0) * (b1 - b0) <= DIRECT) | (depth == BITS)
        if small.any():
            yield _compared(prints, pairs[small], most)
            pairs = pairs[~small]
        if not len(pairs):
            continue
        a0, a1, b0, b1, apart = pairs.T
        bit = np.uint64(1 << (BITS - 1 - depth))
        a, b = _split(prints, a0, a1, bit), _split(prints, b0, b1, bit)
        children = [np.stack(x, 1) for x in ((a0, a, b0, b, apart), (a, a1, b, b1, apart))]
        if depth >= shared:
            other = a0 != b0  # of a node with itself, the crossed pair comes only once
            children += [np.stack((a0, a, b, b1, apart + 1), 1), np.stack((a, a1, b0, b, apart + 1), 1)[other]]
        work.append((depth + 1, np.concatenate(children)))


def _split(prints: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where the given bit turns from 0 to 1 within each sorted range."""
    first = prints[lo]
    border = (first & ~(bit | (bit - np.uint64(1)))) | bit
    return np.clip(np.searchsorted(prints, border), lo, hi)


def _compared(prints: np.ndarray, pairs: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    a0, a1, b0, b1, _ = pairs.T
    wide = b1 - b0
    sizes = (a1 - a0) * wide
    k = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    wide = np.repeat(wide, sizes)
    i, j = np.repeat(a0, sizes) + k // wide, np.repeat(b0, sizes) + k % wide
    near = (np.bitwise_count(prints[i] ^ prints[j]) <= most) & ((i < j) | (np.repeat(a0 != b0, sizes)))
    return i[near], j[near]


def forest(n: int, pairs) -> np.ndarray:
    """The smallest position that each of ``n`` positions is joined to by the pairs."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def top_nodes(prints: DataFrame) -> list[tuple[int, int]]:
    """Nodes (depth, first bits) of the trie that cover all ``prints``, none with over ``NODE_SIZE`` below it.

    Only nodes that are still too large are counted again, some levels further down, so texts that
    share their first bits are split as finely as others. A pass gives at most 2**LEVELS counts
    for each node that is too large.
    """
    done, wide, depth = [], [0], 0
    while wide:
        depth += LEVELS
        inside = prints
        if depth > LEVELS:
            large = prints.sparkSession.createDataFrame([(_signed(w << (BITS - depth + LEVELS)),) for w in wide], "node long")
            inside = prints.join(F.broadcast(large), F.shiftleft(F.shiftrightunsigned("print", BITS - depth + LEVELS), BITS - depth + LEVELS) == F.col("node"))
        counts = [{r["node"]: r["n"] for r in inside.groupBy(F.shiftrightunsigned("print", BITS - depth).alias("node"))
                   .agg(F.count("*").alias("n")).collect()}]
        if depth == BITS:  # shiftrightunsigned by 0 keeps the sign
            counts = [{node % 2**BITS: n for node, n in counts[0].items()}]
        for _ in range(LEVELS):  # the levels above follow from the lowest one
            above: dict[int, int] = {}
            for node, n in counts[0].items():
                above[node >> 1] = above.get(node >> 1, 0) + n
            counts.insert(0, above)
        level = list(counts[0])
        for down, sizes in enumerate(counts):
            at = depth - LEVELS + down
            done += [(at, node) for node in level if sizes[node] <= NODE_SIZE or at == BITS]
            level = [node for node in level if sizes[node] > NODE_SIZE and at < BITS]
            if down < LEVELS:
                level = [child for node in level for child in (2 * node, 2 * node + 1) if child in counts[down + 1]]
        wide = level
    return sorted(done, key=lambda x: x[1] << (BITS - x[0]))


def _signed(number: int) -> int:
    return number - 2**BITS if number >= 2**(BITS - 1) else number


def nodes_near(prints: np.ndarray, starts: np.ndarray, depths: np.ndarray, most: int, shared: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, k): fingerprint i and top node k agree in the node's bits but for ``most`` at most, none of them among the first ``shared``.

    ``starts`` are the smallest numbers below each node, in order. All fingerprints go down the
    tree of nodes together, and leave a branch where they differ too much.
    """
    i = np.arange(len(prints))
    lo, hi, apart = np.zeros(len(i), np.int64), np.full(len(i), len(starts), np.int64), np.zeros(len(i), np.int64)
    found = []
    for depth in range(BITS + 1):
        single = hi - lo == 1
        x, k = i[single], lo[single]
        unused = np.where(depths[k] > 0, BITS - depths[k], 0).astype(np.uint64)
        differing = np.where(depths[k] > 0, (prints[x] ^ starts[k]) >> unused, 0)
        near = (np.bitwise_count(differing) <= most) & (differing >> np.maximum(depths[k] - shared, 0).astype(np.uint64) == 0)
        found.append((x[near], k[near]))
        i, lo, hi, apart = i[~single], lo[~single], hi[~single], apart[~single]
        if not len(i):
            break
        bit = np.uint64(1 << (BITS - 1 - depth))
        middle, one = _split(starts, lo, hi, bit), (prints[i] & bit) > 0
        i, lo, hi, apart = (np.concatenate(x) for x in ((i, i), (lo, middle), (middle, hi), (apart + one, apart + ~one)))
        kept = (lo < hi) & (apart <= (most if depth >= shared else 0))
        i, lo, hi, apart = i[kept], lo[kept], hi[kept], apart[kept]
    return np.concatenate([x for x, _ in found]), np.concatenate([k for _, k in found])


def paired_nodes(prints: DataFrame, nodes: list[tuple[int, int]], most: int, shared: int = 0) -> DataFrame:
    """Each fingerprint once for every pair of top nodes (left_node, right_node) in which it may have partners.

    Only partners with the same first ``shared`` bits count. Then nodes that are no deeper are paired with themselves alone.
    """
    starts = np.array([node << (BITS - depth) for depth, node in nodes], np.uint64)
    depths = np.array([depth for depth, _ in nodes], np.int64)

    def spread(batches):
        for batch in batches:
            own = batch["print"].to_numpy().view(np.uint64)
            home = np.searchsorted(starts, own, side="right") - 1
            for part in np.array_split(np.arange(len(own)), len(own) // 2000 + 1):
                i, k = nodes_near(own[part], starts, depths, most, shared)
                at = home[part][i]
                yield pa.record_batch({"print": own[part][i].view(np.int64), "left_node": np.minimum(at, k), "right_node": np.maximum(at, k)})

    return prints.select("print").mapInArrow(spread, "print long, left_node long, right_node long")


def turned(prints: DataFrame, by: int) -> DataFrame:
    """The fingerprints with their first ``by`` bits moved to the end."""
    return prints.select(F.shiftleft("print", by).bitwiseOR(F.shiftrightunsigned("print", BITS - by)).alias("print"))


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``print`` within ``most`` bits.

    There is a trie for each of ``most + 1`` blocks of bits, one of which two such fingerprints
    share. A trie's top nodes are paired first; a pair of nodes is one group of rows, and a
    fingerprint goes to every pair in which it may have partners: to one, unless over ``NODE_SIZE``
    fingerprints share the block. A group returns one link a fingerprint at most: which others
    it is joined to, not every pair.
    """
    block = BITS // (most + 1)
    tries = [turned(prints, turn * block) for turn in range(most + 1)]
    nodes = [top_nodes(trie) for trie in tries]

    def links(key: tuple, rows: pa.Table) -> pa.Table:
        own = np.sort(rows["print"].to_numpy().view(np.uint64))
        turn, *pair = (k.as_py() for k in key)
        (a, left), (b, right) = (nodes[turn][k] for k in pair)
        top = min(a, b)  # neither node lies below the other, so the rows tell them apart at this depth too
        root = forest(len(own), near_pairs(own, top, left >> (a - top), right >> (b - top), most, block))
        joined = np.flatnonzero(root != np.arange(len(own)))
        back = own << np.uint64(BITS - turn * block) | own >> np.uint64(turn * block)
        return pa.table({"a": back[joined].view(np.int64), "b": back[root[joined]].view(np.int64)})

    spread = [paired_nodes(trie, nodes[turn], most, block).withColumn("turn", F.lit(turn)) for turn, trie in enumerate(tries)]
    return reduce(DataFrame.union, spread).groupBy("turn", "left_node", "right_node").applyInArrow(links, "a long, b long")


def near_groups(docs: DataFrame, words_per_shingle: int = 3, most: int = 2) -> DataFrame:
    """Each document's fingerprint and group: columns doc_id, print, component_id.

    Two texts are linked when their fingerprints differ in at most ``most`` bits; a group is
    everything that links reach, named by its smallest doc_id. Null and empty texts have
    fingerprint 0 and are linked like others. Repeated rows are returned as often as they
    come; a null doc_id names a group only if the group has no other.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("print")), "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_prints")
    groups = components(stored(near_links(distinct, most), "print_links"))
    named = (distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
             .withColumn("root", F.coalesce("root", "print")))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("print", "component_id"), "print").select("doc_id", "print", "component_id")
