"""Document fingerprints of spot signatures.

Common words such as articles stand all over running prose and hardly in headers and link
lists. Each occurrence of such an anchor, chained with the content words that follow it,
is one signature; a fingerprint is the set of a text's signatures. Texts with few anchors,
such as tables, code and other languages, are known by all their words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

# Frequent function words of English, German, French and Spanish.
ANCHORS = frozenset("""
the a an of to and in is was for that with on as are be this by from or it at
der die das und ist von zu mit den dem ein eine im nicht auf für des sich
le la les un une et est de des du en que qui dans pour par sur au
el los las una y es del se por con para su al lo
""".split())

WORDS = re.compile(r"\w+")
HEX_DIGITS = 8  # of one signature in a fingerprint
# Share of the content words that the anchors' chains reach at least in running prose.
PROSE = 0.25
# One word in so many ends a piece of a text with few anchors.
PIECE_WORDS = 4


def signatures(text: str, chain: int = 2) -> np.ndarray:
    """Sorted distinct hashes of all spots of a text.

    The text's start counts as an anchor too, so that a text without anchors still has a
    signature, and one of anchors alone is known by its words. Where anchors reach too little
    of a text, all its content words count too, in pieces that end at words picked by their
    hash: a change of one word leaves the other pieces as they are.
    """
    digest = xxhash.xxh32_intdigest
    content: list[str] = []
    spots = [("", 0)]
    for word in WORDS.findall(text.lower()):
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    found = {" ".join((a, *content[i:i + chain])) for a, i in spots if i < len(content)}
    reached = {k for a, i in spots if a for k in range(i, min(i + chain, len(content)))}
    if len(content) > chain and len(reached) < PROSE * len(content):
        piece: list[str] = []
        for k, word in enumerate(content, 1):
            piece.append(word)
            if digest(word) % PIECE_WORDS == 0 or k == len(content):
                found.add(" ".join(("", "", *piece)))
                piece = []
    return np.unique(np.array([digest(s) for s in found or {text}], ">u4"))


def to_fingerprint(text: str | None) -> str:
    return signatures(text).tobytes().hex() if text else ""


def jaccard(a: str, b: str, at_least: float = 0.0) -> float:
    """Likeness of two fingerprints: shared signatures by all signatures.

    Sets of such different length that they cannot reach ``at_least`` are not compared and
    give 0. Two empty fingerprints are alike.
    """
    if a == b:
        return 1.0
    short, long = sorted((len(a), len(b)))
    if not short or short < at_least * long:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4") for s in (a, b))
    shared = len(np.intersect1d(x, y, assume_unique=True))
    likeness = shared / (len(x) + len(y) - shared)
    return likeness if likeness >= at_least else 0.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: its sorted signatures in hexadecimal; '' for null or empty."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([to_fingerprint(t.as_py()) for t in texts], pa.string())

    return prints(text)


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprint columns, 0 to 1; a null fingerprint counts as empty."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([jaccard(x.as_py() or "", y.as_py() or "", at_least) for x, y in zip(left, right)], pa.float64())

    return compared(a, b)


def in_id_order(docs: DataFrame) -> tuple[DataFrame, Window]:
    """``docs`` split into stretches of descending doc_id, and the window that orders a stretch.

    A stretch ends with a copy (``is_copy``) of the row that opens the next one, the last with
    a copy of the very first row, so every row finds its successor in its own stretch.
    """
    stretches = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / stretches for i in range(1, stretches)], 100 * stretches)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf("int")
    def stretch_of(ids: pa.Array) -> pa.Array:
        place = np.searchsorted(cuts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
        return pa.array(place.astype(np.int32))

    placed = docs.withColumn("stretch", stretch_of("doc_id"))
    tops = sorted((r["stretch"], r["top"]) for r in placed.select("stretch", "doc_id").groupBy("stretch")
                  .agg(F.max("doc_id").alias("top")).collect())  # one row a stretch
    # The row that opens a stretch is copied to the one before it in descending order.
    copies = {s: (top, tops[(i + 1) % len(tops)][0]) for i, (s, top) in enumerate(tops)}
    is_top = F.lit(False)
    table = F.array(*[F.struct(F.lit(copies.get(s, (None, 0))[0]).cast("long").alias("top"),
                               F.lit(copies.get(s, (None, 0))[1]).alias("to")) for s in range(len(cuts) + 1)])
    own = F.get(table, F.col("stretch"))
    here = F.struct(F.col("stretch").alias("to"), is_top.alias("is_copy"))
    there = F.struct(own["to"].alias("to"), F.lit(True).alias("is_copy"))
    spread = (placed.withColumn("at", F.explode(F.when(F.col("doc_id").eqNullSafe(own["top"]), F.array(here, there))
                                                .otherwise(F.array(here))))
              .withColumn("stretch", F.col("at.to")).withColumn("is_copy", F.col("at.is_copy")).drop("at"))
    order = Window.partitionBy("stretch").orderBy("is_copy", F.col("doc_id").desc_nulls_last(), "text")
    return spread, order


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike they are.

    The edited text's last third is replaced by as much of the start of the next document in
    descending doc_id (after the last comes the first). Columns: doc_id, text, edited,
    fingerprint, edited_fingerprint, near_edited, near_next. Null texts count as empty, rows
    with a null doc_id come last, and repeated ids follow each other by text.
    """
    rows, order = in_id_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    third = F.floor(F.char_length("text") / 3).cast("int")
    # Texts are shuffled once, for the window; taking the next fingerprint from another window
    # would shuffle them again, so it is worked out from the next text.
    paired = (rows.withColumn("next_text", F.lead("text").over(order))
              .where("not is_copy")
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.char_length("text") - third),
                                             F.substring("next_text", F.lit(1), third))))
    return (paired.withColumn("fingerprint", fingerprint(F.col("text")))
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .withColumn("next_fingerprint", fingerprint(F.col("next_text")))
            .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint")))
            .select("doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"))
