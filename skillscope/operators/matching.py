"""Which of many terms occur in texts, as literal, case-sensitive substrings."""

from __future__ import annotations

import functools

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .joins import broadcast_if_small


@functools.lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for t in terms:
        found.add_word(t, t)
    found.make_automaton()
    return found


def terms_in(text: Column, terms: list[str]) -> Column:
    """The distinct terms that occur in a text, sorted; none for NULL.

    An Aho-Corasick automaton finds all of them in one pass over the text, however many there are.
    """
    known = tuple(sorted({t for t in terms if t}))
    if not known:
        return F.array().cast("array<string>")

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        automaton = _automaton(known)
        return pa.array([sorted({t for _, t in automaton.iter(x)}) if x else [] for x in texts.to_pylist()], pa.list_(pa.string()))

    # Spark may repeat a deterministic function, for instance in a filter before an explode.
    return found.asNondeterministic()(text)


def with_terms(rows: DataFrame, text: str, terms: DataFrame, term: str, limit: int) -> DataFrame:
    """``rows`` with ``found_terms``: the distinct terms that occur in each text.

    Up to ``limit`` terms go to every task. More are never gathered: every substring of each distinct
    text, of every length some term has, is joined to the terms.
    """
    t = terms.select(F.col(term).alias("_term")).where(F.length(term) > 0).distinct()
    known = [r["_term"] for r in t.limit(limit + 1).collect()]
    if len(known) <= limit:
        return rows.withColumn("found_terms", terms_in(F.col(text), known))
    # One row per distinct term length: at most the longest term's length.
    lengths, _ = broadcast_if_small(t.select(F.length("_term").alias("_len")).distinct(), 10_000)
    substrings = F.expr(f"transform(sequence(1, length({text}) - _len + 1), i -> substring({text}, i, _len))")
    parts = (rows.select(text).where(F.col(text).isNotNull()).distinct()
             .join(lengths, F.length(text) >= F.col("_len")).select(text, F.explode(substrings).alias("_term")))
    found = parts.join(t, "_term").groupBy(text).agg(F.array_sort(F.collect_set("_term")).alias("found_terms"))
    return rows.join(found, text, "left").select(*rows.columns, F.coalesce("found_terms", F.array().cast("array<string>")).alias("found_terms"))


def substring_matches(texts: DataFrame, text: str, terms: DataFrame, term: str, limit: int) -> DataFrame:
    """Distinct (text, term) pairs where ``term`` occurs in ``text``; each distinct text is searched once."""
    return with_terms(texts.select(text).distinct(), text, terms, term, limit).select(text, F.explode("found_terms").alias(term))
