"""Mixing sources to target shares of a training corpus.

Each source's words form one stream, packed into blocks of a fixed number of words. The mix
is a set of slots in output shards. Every slot draws its shard evenly, so a shard's counts
by source are multinomial, and a slot's number leads through a pseudorandom permutation of
the source's blocks to the block it takes. A source is thus read evenly before any of its
blocks comes a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skillscope.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
# Parts into which a source's stream is cut to number its words, so that no task orders a whole source.
STREAM_PARTS = 256
PERMUTATION_ROUNDS = 12


def targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most_repeats: int) -> DataFrame:
    """Give each source (columns source, source_size) its ``target`` of ``total_share`` of all words.

    Sources in order of their names, null last, weigh ``weights`` in turn. A target stops at
    ``most_repeats`` times the source's size, and the excess goes to the others by weight.
    There is one row a source, so one task orders them.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
            .withColumn("most", F.col("source_size") * most_repeats))
    # Sources reach their limit in order of limit by weight. One stays below if what is left for
    # it and all after it, dealt by weight, is less than its limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumn("left", total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(after)))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level")))
    return (rows.withColumn("level", level.over(everything)["level"])
            .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("most")), F.col("most")).cast("double"))
            .select("source", "source_size", "target"))


def permuted(slot: Column, source: Column, n: Column) -> Column:
    """A pseudorandom permutation of 0 to n - 1 for each source.

    Each round pairs every number with another by a secret sum, and swaps those pairs that a hash picks.
    """
    def swap(x: Column, k: Column) -> Column:
        other = (F.pmod(F.xxhash64(source, k), n) - x + n) % n
        return F.when(F.xxhash64(source, k, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), slot, swap)


def mixed_blocks(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5, most_repeats: int = 2,
                 words_per_shard: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source), as two tables.

    The first has a row for every document: doc_id, source, size, first_word (its place
    in its source's stream), source_size, target. The second is the mix: shard, slot, source,
    block. A null text has no words; a null source is a source of its own. Repeated rows are
    documents of their own; those that agree in id, source and size stand next to each other.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(STREAM_PARTS))
    rows = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .withColumn("part", part), "sizes")
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(ahead), F.lit(0)))
    sources = stored(targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, total_share, most_repeats)
                     .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
                     .withColumn("slots", F.round(F.col("blocks") * F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")),
                     "targets")
    within = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    facts = parts.alias("p").join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
    facts = facts.select("p.source", "part", "part_start", "source_size", "target")
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = (placed.alias("d").join(facts.alias("f"), F.col("d.source").eqNullSafe(F.col("f.source")) & (F.col("d.part") == F.col("f.part")))
              .select("doc_id", "d.source", "size", (F.col("part_start") + F.col("before")).alias("first_word"), "source_size", "target"))

    shards = F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy(F.lit(1))) / words_per_shard))
    runs = (sources.withColumn("shards", shards).where("slots > 0")
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.expr("(slots - 1) div 4096"))))
            .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "run")
            .withColumn("slot", F.explode(F.sequence(F.col("run") * 4096, F.least(F.col("run") * 4096 + 4095, F.col("slots") - 1)))))
    mix = runs.select(F.pmod(F.xxhash64("source", "slot", F.lit("shard")), F.col("shards")).alias("shard"), "slot", "source",
                      permuted(F.col("slot") % F.col("blocks"), F.col("source"), F.col("blocks")).alias("block"))
    return placed, mix


def taken_words(placed: DataFrame, mix: DataFrame) -> DataFrame:
    """What the mix takes of each document: ``placed`` with ``uses``, an array of (from_word, to_word,
    times) for the document's part of each block, words counted from 0 within the document."""
    last = F.greatest(F.col("first_word"), F.col("first_word") + F.col("size") - 1)
    touched = placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("first_word") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))))
    # The mix comes out of one row a source, which Spark takes for a table small enough to broadcast.
    times = mix.groupBy("source", "block").agg(F.count("*").alias("times")).hint("merge")
    start = F.col("d.block") * BLOCK_WORDS - F.col("first_word")
    piece = F.struct(F.greatest(F.lit(0).cast("long"), start).alias("from_word"), F.least(F.col("size"), start + BLOCK_WORDS).alias("to_word"), "times")
    hits = (touched.alias("d").join(times.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.block") == F.col("t.block")))
            .select("d.source", "first_word", piece.alias("piece")))
    # A document with words is the only one at its place in its source's stream.
    uses = hits.groupBy("source", "first_word").agg(F.array_sort(F.collect_list("piece")).alias("uses")).hint("merge")
    return (placed.alias("d").join(uses.alias("u"), F.col("d.source").eqNullSafe(F.col("u.source"))
                                   & (F.col("d.first_word") == F.col("u.first_word")) & (F.col("size") > 0), "left")
            .select("d.*", F.coalesce("uses", F.array().cast("array<struct<from_word:bigint,to_word:bigint,times:bigint>>")).alias("uses")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with the text that was taken of each.

    A document whose words the mix takes twice comes twice. White space before a word goes with
    it. Documents of which nothing is taken are left out; rows alike in id, source and number of
    words are taken alike.
    """
    placed, mix = mixed_blocks(docs, **settings)
    taken = taken_words(placed, mix).where("size(uses) > 0").groupBy("doc_id", "source", "size").agg(F.max("uses").alias("uses")).hint("merge")
    # The documents' own columns travel in one struct, where their names clash with none of these.
    counted = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    copies = F.sequence(F.lit(1), F.array_max(F.transform("t.uses", lambda u: u["times"])).cast("int"))
    rows = (counted.alias("d").join(taken.alias("t"), F.col("doc.doc_id").eqNullSafe(F.col("t.doc_id"))
                                    & F.col("doc.source").eqNullSafe(F.col("t.source")) & (F.col("d.size") == F.col("t.size")))
            .select("doc", "d.size", F.col("t.uses").alias("uses"), F.explode(copies).alias("copy")))
    rows = rows.withColumn("uses", F.filter("uses", lambda u: u["times"] >= F.col("copy")))
    kept = F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["to_word"] - u["from_word"])
    words = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    rows = rows.withColumn("words", F.explode(F.array(F.when(kept < F.col("size"), words))))
    cut = F.array_join(F.flatten(F.transform("uses", lambda u: F.slice("words", (u["from_word"] + 1).cast("int"),
                                                                      (u["to_word"] - u["from_word"]).cast("int")))), "")
    rows = rows.select("doc", F.when(F.col("words").isNull(), F.col("doc.text")).otherwise(cut).alias("text"))
    return with_texts(rows, docs.columns)


def with_texts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents kept in the struct ``doc``, with the new ``text`` and its length in ``n_chars``."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in columns])


def shard_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix as output shards: each slot's words, to be written by ``shard`` in order of ``slot``.

    Columns: shard, source, slot, block, text. A block holds ``BLOCK_WORDS`` words of its source's
    stream, the last one of a source fewer; where it goes over several documents, their words follow
    each other in the order of the stream. Words are joined by one space.
    """
    placed, mix = mixed_blocks(docs, **settings)
    # Rows alike in id, source and size stand next to each other in the stream; numbers tell them apart.
    alike = Window.partitionBy("doc_id", "source", "size")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    texts = docs.select("doc_id", "source", size.alias("size"), "text").where("size > 0").withColumn("copy", F.row_number().over(alike.orderBy("text")))
    places = placed.where("size > 0").withColumn("copy", F.row_number().over(alike.orderBy("first_word")))
    both = texts.alias("d").join(places.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.source").eqNullSafe(F.col("p.source"))
                                 & (F.col("d.size") == F.col("p.size")) & (F.col("d.copy") == F.col("p.copy")))
    both = both.select("d.source", "first_word", "d.size", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    start = F.col("block") * BLOCK_WORDS - F.col("first_word")
    own = F.slice("words", (F.greatest(start, F.lit(0)) + 1).cast("int"), (F.least(start, F.lit(0)) + BLOCK_WORDS).cast("int"))
    pieces = (both.withColumn("block", F.explode(F.sequence(F.floor(F.col("first_word") / BLOCK_WORDS), F.floor((F.col("first_word") + F.col("size") - 1) / BLOCK_WORDS))))
              .select("source", "block", F.struct("first_word", F.array_join(own, " ").alias("text")).alias("piece")))
    blocks = pieces.groupBy("source", "block").agg(F.array_join(F.array_sort(F.collect_list("piece"))["text"], " ").alias("text"))
    return (mix.hint("merge").alias("m").join(blocks.alias("b"), F.col("m.source").eqNullSafe(F.col("b.source")) & (F.col("m.block") == F.col("b.block")))
            .select("shard", "m.source", "slot", "m.block", "text"))
