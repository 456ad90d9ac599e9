"""Places in linked lists that no single machine holds, with running sums along them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skillscope.llm.storage import stored

# Items that one task walks from end to end; longer lists are shortened first.
SHORT_LIST = 20_000


def _shortened(items: DataFrame, sums: list[str], turn: int) -> DataFrame:
    """Hang about every fourth item below the one before it, which takes over its link and sums.

    Items toss a coin. One with tails goes if the item before it has heads; the first of a list
    always has heads. Every item is before one other at most, so no key is hot.
    """
    heads = (F.col("first") | (F.xxhash64("id", F.lit(turn)) % 2 == 0)).alias("heads")
    one = items.select("id", "next", "first", heads, F.struct(*sums).alias("sums"))
    p, x = one.alias("p"), one.alias("x")
    pairs = p.join(x, F.col("p.next") == F.col("x.id"), "left")
    takes = F.col("p.heads") & ~F.coalesce(F.col("x.heads"), F.lit(True))

    def row(item: str, following, values, hung) -> F.Column:
        return F.struct(F.col(f"{item}.id").alias("id"), following.alias("next"), F.col(f"{item}.first").alias("first"),
                        *[v.alias(s) for s, v in zip(sums, values)], hung.alias("hung"))

    own = lambda item: [F.col(f"{item}.sums.{s}") for s in sums]
    both = [a + b for a, b in zip(own("p"), own("x"))]
    taker = row("p", F.when(takes, F.col("x.next")).otherwise(F.col("p.next")), [F.when(takes, b).otherwise(a) for a, b in zip(own("p"), both)], F.lit(False))
    hung = row("x", F.col("p.id"), own("p"), F.lit(True))
    kept = row("x", F.col("x.next"), own("x"), F.lit(False))
    tails = F.col("x.id").isNotNull() & ~F.col("x.heads")
    rows = F.array(F.when(F.col("p.heads"), taker), F.when(takes, hung), F.when(tails & ~F.col("p.heads"), kept))
    return pairs.select(F.inline(F.filter(rows, lambda r: r.isNotNull())))


def _walked(items: DataFrame, sums: list[str]) -> DataFrame:
    """The sums before each item of short lists, found by one task."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {r["id"]: r for batch in batches for r in batch.to_pylist()}
        out = []
        for head in [r for r in rows.values() if r["first"]]:
            before, row = [0] * len(sums), head
            while row:
                out.append([row["id"], *before])
                before = [b + row[s] for b, s in zip(before, sums)]
                row = rows.get(row["next"])
        for at in range(0, len(out), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out[at:at + 10_000])], ["id", *sums])

    schema = ", ".join(f"{c} bigint" for c in ["id", *sums])
    return items.select("id", "next", "first", *sums).coalesce(1).mapInArrow(walk, schema)


def sums_before(items: DataFrame, sums: list[str], short_list: int = SHORT_LIST) -> DataFrame:
    """For every item (``id``, ``next``, ``first``, and numbers to sum) the sums over all items before it.

    ``next`` is the id of the following item, null at a list's end; ``first`` marks where a list
    begins. A number of 1 for every item gives the place in the list. Lists are shortened by a
    quarter at a time until one task can walk them; then the items taken out find their sums
    through those they hang below.
    """
    left, hung, turns = stored(items.select("id", "next", "first", *sums), "list"), [], 0
    while left.count() > short_list:
        rows = stored(_shortened(left, sums, turns), "shorter_list")
        left, turns = rows.where("not hung").drop("hung"), turns + 1
        hung.append(rows.where("hung").select("id", F.col("next").alias("up"), *sums))
    known = stored(_walked(left, sums), "list_sums")
    if not hung:
        return known
    below = hung[0]
    for more in hung[1:]:
        below = below.union(more)
    # What an item hangs below was taken out later or never, so a chain is no longer than ``turns``.
    for _ in range((turns - 1).bit_length()):
        below = stored(below, "hung_items")
        above = below.select(F.col("id").alias("up"), F.col("up").alias("higher"), *[F.col(s).alias(f"more_{s}") for s in sums])
        below = below.join(above, "up", "left").select(
            "id", F.coalesce("higher", "up").alias("up"), *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in sums])
    top = known.select(F.col("id").alias("up"), *[F.col(s).alias(f"top_{s}") for s in sums])
    return known.union(below.join(top, "up").select("id", *[(F.col(s) + F.col(f"top_{s}")).alias(s) for s in sums]))
