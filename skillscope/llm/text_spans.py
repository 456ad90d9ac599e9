"""Places of patterns in texts, as SQL expressions whose time grows in proportion to the matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Items folded at once. Every step of a fold copies what it gathered so far, so this bounds the copies.
FOLD = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: int, step: Callable[[Column, Column], Column]) -> Column:
    """The whole number that ``step(number, item)`` gives after each item, beginning from ``start``."""
    within, across = "struct<last:int,all:array<int>>", "struct<last:int,all:array<array<int>>>"

    def add(done: Column, x: Column) -> Column:
        return bound(step(done["last"], x), lambda n: F.struct(n.alias("last"), F.concat(done["all"], F.array(n)).alias("all")).cast(within))

    def fold(all_items: Column) -> Column:
        def add_block(done: Column, k: Column) -> Column:
            first = F.struct(done["last"].alias("last"), F.array().cast("array<int>").alias("all")).cast(within)
            block = F.aggregate(F.slice(all_items, k, F.lit(FOLD)), first, add)
            return bound(block, lambda b: F.struct(b["last"].alias("last"), F.concat(done["all"], F.array(b["all"])).alias("all")).cast(across))

        none = F.struct(F.lit(start).alias("last"), F.array().cast("array<array<int>>").alias("all")).cast(across)
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(FOLD))
        return F.aggregate(starts, none, add_block, lambda done: F.flatten(done["all"]))

    return bound(items, fold)


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern, leftmost and without overlap: ``array<struct<start, end, value>>``.

    Offsets count code points, the end exclusive; ``value`` is the text of ``group``.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    steps = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps, lambda m, gap: F.struct(
        m.alias("match"), gap.alias("gap"), F.char_length(m).alias("size")))

    def placed(found: Column) -> Column:
        ends = running(found, 0, lambda end, x: end + x["gap"] + x["size"])
        return F.zip_with(found, ends, lambda x, end: F.struct(
            (end - x["size"]).alias("start"), end.alias("end"),
            (F.regexp_extract(x["match"], pattern, group) if group else x["match"]).alias("value")))

    # Behind the last match there is only a gap.
    return bound(F.filter(steps, lambda x: x["match"].isNotNull()), placed)


def replaced(text: Column, spans: Column, by: str) -> Column:
    """The text with each span (start, end), or run of overlapping spans, replaced; spans come by start."""
    chunk = 1024

    def cut(chunks: Column) -> Column:
        def part(a: Column, b: Column) -> Column:  # reads only the chunks that it lies in
            first = F.floor(a / chunk).cast("int")
            near = F.array_join(F.slice(chunks, first + 1, F.floor(b / chunk).cast("int") - first + 1), "")
            return F.substring(near, a - first * chunk + 1, b - a)

        reached = F.concat(F.array(F.lit(0)), running(spans, 0, lambda at, s: F.greatest(at, s["end"])))
        # The last number has no span: there the rest of the text follows.
        return F.array_join(F.zip_with(spans, reached, lambda s, at: F.when(s.isNull(), part(at, F.char_length(text)))
                                       .when(s["start"] >= at, F.concat(part(at, s["start"]), F.lit(by))).otherwise("")), "")

    whole = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(whole, cut)).otherwise(text)
